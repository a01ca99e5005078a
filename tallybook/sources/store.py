"""The storage root for the tables that jobs read and write."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybook import schemas
from tallybook.registers import Register
from tallybook.scratch import new_scratch_path
from tallybook.sources.tables import KeyedTable, Table

QUARANTINE_BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class Store:
    """Tables, quarantined rows and stream checkpoints under a root accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        """Return the path of `name` under the store root."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return a table that supports full and partition-level overwrites."""
        return Table(self.spark, self.path(name), schema, partition_by)

    def keyed_table(
        self, name: str, key: Sequence[str], schema: StructType | None = None
    ) -> KeyedTable:
        """Return a table that supports upserts by key."""
        return KeyedTable(self.spark, self.path(name), key, schema)

    @property
    def ledger(self) -> Table:
        """The ledger of control totals, partitioned by period."""
        return self.table("control_ledger", schemas.LEDGER, ["period"])

    def register(self, register: Register) -> KeyedTable:
        """Return the table holding a register's current records."""
        return self.keyed_table(register.table, [register.key], register.schema)

    def quarantine(self, name: str, rejected_df: DataFrame, batch_name: str) -> None:
        """Quarantine rejected rows. Idempotent: rerunning a batch overwrites its partition."""
        labelled_df = rejected_df.withColumn(QUARANTINE_BATCH_COLUMN, F.lit(batch_name))
        table = self._quarantine_table(name)
        table.overwrite_partitions(labelled_df, table.partitions() & {batch_name})

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows quarantined under `name`, each with the `batch` that rejected it."""
        return self._quarantine_table(name).read()

    def _quarantine_table(self, name: str) -> Table:
        return self.table(f"quarantine/{name}", partition_by=[QUARANTINE_BATCH_COLUMN])
