"""Versioned Parquet tables with immutable files and atomic commits.

Spark's built-in overwrite deletes before it writes, so a job that fails midway loses rows. Here
each write goes to a new directory under `data/`, and only then is a commit file listing the table's
directories published under `commits/`. Readers use the latest commit, so writes are atomic and a
DataFrame stays pinned to the snapshot it was read from.

Concurrent writers to the same table are not supported.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallybook.files import Folder
from tallybook.functions.text import null_to_empty

WRITE_ID_COLUMN = "write_id"
UNPARTITIONED_KEY = ""
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MICRO_BATCH_NAME_PATTERN = re.compile(r"(.+)@([0-9]{8,})")


def micro_batch_name(stream_name: str, batch_id: int) -> str:
    """Format a micro-batch name. Tables only need to track the latest batch ID per stream."""
    return f"{stream_name}@{batch_id:08d}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")


@dataclass(frozen=True)
class Commit:
    """A table snapshot: each partition's directories (oldest first) and the committed batches."""

    version: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)
    last_micro_batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned Parquet table under `root`.

    Partitions are identified by the value of the first `partition_by` column, which must be a string.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._schema = schema
        self._partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._head().version > 0

    def partitions(self) -> set[str]:
        """Return the values of the first partition column, including empty partitions."""
        return set(self._head().folders)

    def has_batch(self, batch: str) -> bool:
        """Return whether a write with this `batch` name has been committed."""
        head = self._head()
        if micro_batch_match := MICRO_BATCH_NAME_PATTERN.fullmatch(batch):
            return int(micro_batch_match[2]) <= head.last_micro_batches.get(
                micro_batch_match[1], -1
            )
        return batch in head.batches

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the Parquet directories of the current snapshot, for external readers."""
        return self._paths(self._head(), partitions)

    def superseded_paths(self) -> list[str]:
        """Return directories the current snapshot no longer references, for retention cleanup."""
        head = self._head()
        active_paths = {path for paths in head.folders.values() for path in paths}
        active_parents = {path.rsplit("/", 1)[0] for path in active_paths}
        # Skip in-progress writes, which sort after all committed ones.
        pending_prefix = _write_prefix(head.version + 1)
        stored_paths = []
        for write_dir in (
            f"data/{name}"
            for name in self._folder.names("data")
            if name < pending_prefix
        ):
            stored_paths += (
                self._partition_folders(write_dir)
                if write_dir in active_parents
                else [write_dir]
            )
        return [
            f"{self._folder.path}/{path}"
            for path in stored_paths
            if path not in active_paths
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        head = self._head()
        return self._scan(head, self._paths(head, partitions)).drop(WRITE_ID_COLUMN)

    def overwrite(self, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite the whole table, recording the `batch` name for `has_batch`."""
        head = self._head()
        self._commit(head, df, self._write(head, df), batch)

    def overwrite_partitions(
        self, df: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any others listed in `partitions`."""
        head = self._head()
        truncated_folders = {partition: [] for partition in partitions}
        self._commit(head, df, head.folders | truncated_folders | self._write(head, df))

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows without rewriting existing data, recording the `batch` name for `has_batch`."""
        head = self._head()
        new_folders = self._write(head, df)
        merged_folders = {
            value: head.folders.get(value, []) + paths
            for value, paths in new_folders.items()
        }
        self._commit(head, df, head.folders | merged_folders, batch)

    def create_partitions(self, partitions: Collection[str]) -> set[str]:
        """Write a schema-only Parquet file for each missing partition and return those created."""
        head = self._head()
        missing_partitions = set(partitions) - set(head.folders)
        if missing_partitions:
            partition_column = self._partition_by[0]
            write_dir = self._new_write(head)
            empty_df = create_empty_df(self.spark, self._schema_at(head))
            new_folders = {
                value: [f"{write_dir}/{partition_column}={value}"]
                for value in missing_partitions
            }
            for (path,) in new_folders.values():
                empty_df.drop(partition_column).write.parquet(
                    f"{self._folder.path}/{path}"
                )
            self._commit(head, empty_df, head.folders | new_folders)
        return missing_partitions

    def _head(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so binary search avoids a listing."""

        def is_uncommitted(version: int) -> bool:
            return not self._folder.has(_commit_file_path(version))

        upper_bound = next(2**power for power in count() if is_uncommitted(2**power))
        latest_version = bisect_left(range(1, upper_bound), True, key=is_uncommitted)
        if not latest_version:
            return Commit()
        return Commit(
            **json.loads(self._folder.read_text(_commit_file_path(latest_version)))
        )

    def _schema_at(self, head: Commit) -> StructType:
        if head.schema is None and self._schema is None:
            raise FileNotFoundError(f"No table has been written at {self._folder.path}")
        return self._schema or StructType.fromJson(head.schema)

    def _paths(self, head: Commit, partitions: Collection[str] | None) -> list[str]:
        selected_partitions = sorted(
            head.folders if partitions is None else set(partitions)
        )
        relative_paths = [
            path
            for partition in selected_partitions
            for path in head.folders.get(partition, [])
        ]
        return [f"{self._folder.path}/{path}" for path in relative_paths]

    def _scan(self, head: Commit, paths: list[str]) -> DataFrame:
        schema = StructType(
            [*self._schema_at(head).fields, StructField(WRITE_ID_COLUMN, StringType())]
        )
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self._folder.path}/data"
        )
        # Spark reads an empty partition value back as null.
        partition_exprs = {
            column: null_to_empty(column) for column in head.partition_by
        }
        return reader.parquet(*paths).withColumns(partition_exprs).select(*schema.names)

    def _new_write(self, head: Commit) -> str:
        return f"data/{_write_prefix(head.version + 1)}-{uuid4().hex[:8]}"

    def _write(self, head: Commit, df: DataFrame) -> dict[str, list[str]]:
        """Write `df` to a new directory and return the written paths by partition value."""
        if head.version and head.partition_by != self._partition_by:
            raise ValueError(
                f"{self._folder.path} is partitioned by {head.partition_by}"
            )
        write_dir = self._new_write(head)
        df = df.select(*self._schema.names) if self._schema else df
        df.write.partitionBy(*self._partition_by).parquet(
            f"{self._folder.path}/{write_dir}"
        )
        if not self._partition_by:
            return {UNPARTITIONED_KEY: [write_dir]}
        return {
            _parse_partition_value(path): [path]
            for path in self._partition_folders(write_dir)
        }

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._folder.names(write_dir)
            if "=" in name
        ]

    def _commit(
        self,
        head: Commit,
        df: DataFrame,
        folders: dict[str, list[str]],
        batch: str | None = None,
    ) -> None:
        schema = (self._schema or df.schema).jsonValue()
        batches = head.batches
        last_micro_batches = head.last_micro_batches
        if micro_batch_match := MICRO_BATCH_NAME_PATTERN.fullmatch(batch or ""):
            last_micro_batches = last_micro_batches | {
                micro_batch_match[1]: int(micro_batch_match[2])
            }
        elif batch:
            batches = [*batches, batch]
        elif (schema, folders) == (head.schema, head.folders):
            return
        commit = Commit(
            head.version + 1,
            schema,
            self._partition_by,
            folders,
            batches,
            last_micro_batches,
        )
        self._folder.publish_text(
            _commit_file_path(commit.version), json.dumps(asdict(commit))
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, whose upsert cost scales with the rows changed.

    Changed rows are appended as deltas and supersede older versions at read time. The table is
    compacted once it has more than `max_deltas` deltas, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        schema: StructType | None = None,
        max_deltas: int = 20,
    ):
        super().__init__(spark, root, schema)
        self._key = list(key)
        self._max_deltas = max_deltas

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the latest row for each key."""
        head = self._head()
        paths = self._paths(head, partitions)
        base_df = self._scan(head, paths[:1]).drop(WRITE_ID_COLUMN)
        if len(paths) <= 1:
            return base_df
        deltas_df = self._scan(head, paths[1:])
        unchanged_df = base_df.join(
            deltas_df.select(*self._key), self._key, "left_anti"
        )
        if len(paths) > 2:
            latest_row = F.max_by(F.struct(*base_df.columns), WRITE_ID_COLUMN).alias(
                "row"
            )
            deltas_df = deltas_df.groupBy(*self._key).agg(latest_row).select("row.*")
        return deltas_df.select(*base_df.columns).unionByName(unchanged_df)

    def upsert(self, changes_df: DataFrame, batch: str | None = None) -> None:
        """Insert or replace whole rows. `changes_df` must have at most one row per key."""
        self.append(changes_df, batch)
        if len(self.paths()) > self._max_deltas + 1:
            self.overwrite(self.read())


def _commit_file_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _write_prefix(version: int) -> str:
    return f"{WRITE_ID_COLUMN}={version:010d}"


def _parse_partition_value(path: str) -> str:
    value = path.rsplit("=", 1)[1]
    return "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
