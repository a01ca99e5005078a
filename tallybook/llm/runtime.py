"""Spark helpers for the operators: code distribution, text UDFs, joins and materialization."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybook.files import Folder
from tallybook.llm.texts import BLOCK_BYTES, TextBlock
from tallybook.scratch import new_scratch_path, materialize
from tallybook.session import session_settings

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_supplied_contexts: WeakSet = WeakSet()
_ship_package_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    package_dir = Path(__file__).parents[1]
    with _ship_package_lock:
        # A package imported from an archive was already distributed through --py-files.
        if package_dir.is_dir() and spark.sparkContext not in _supplied_contexts:
            folder = Folder(spark, new_scratch_path(spark, "code"))
            folder.publish_bytes("tallybook-code.zip", _zip_package(package_dir))
            spark.sparkContext.addPyFile(f"{folder.path}/tallybook-code.zip")
            _supplied_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, clean up its shuffle files, and read it back."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint that the next join of `df` should be a sort-merge join, so neither side is broadcast.

    Spark estimates a side's size from its compressed source files, ignoring any later row fan-out.
    It can therefore mistake millions of rows for a small table and collect them in one process.
    """
    return df.hint("merge")


def to_valid_text(column: Column | str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 bytes with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def apply_text_udf(
    column: Column | str,
    func: Callable[[TextBlock], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to blocks of `block_bytes`. It returns one value per text."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, TextBlock.of(batch).split(block_bytes))

    return F.arrow_udf(process_batches, return_type)(to_valid_text(column))


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors, then apply `transform` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(transform, schema)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_lookup(df: DataFrame, key: Column, table: DataFrame, name: str) -> DataFrame:
    """Left join `table` on `key` and add its `value` as column `name`, or null if unmatched."""
    key_col = unique_column_name(df, "key")
    lookup_df = table.select(F.col("key").alias(key_col), F.col("value").alias(name))
    return df.drop(name).join(lookup_df, key == F.col(key_col), "left").drop(key_col)


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its integer grouping `key`, so hot keys can span many tasks.

    Adaptive query execution splits skewed partitions only if both join sides come directly from a
    shuffle. Joining on the key's bitwise complement forces that shuffle on the aggregate side.
    """
    agg_key_col = unique_column_name(df, "key")
    condition = F.bitwise_not(key) == F.bitwise_not(agg_key_col)
    return df.join(agg_df.withColumnRenamed(key, agg_key_col), condition, how).drop(
        agg_key_col
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash, to tell apart rows with duplicate or null ids."""
    key = F.struct(F.col(id_col), F.xxhash64(F.col(text_col).cast("string")))
    return key.cast("struct<id: long, variant: long>")


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most `max_rows` distinct rows, ordered by content hash."""
    unit_hash = F.pmod(F.xxhash64(*df.columns), F.lit(2**52)) / 2**52
    # Prefilter so that the final top-k stays small regardless of the number of partitions.
    candidates_df = df.where(unit_hash * df.count() < 2 * max_rows)
    return candidates_df.distinct().orderBy(unit_hash).limit(max_rows)
