"""A directory of input tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallybook.files import Folder
from tallybook.schemas import TABLES

# By default, file streams skip files over a week older than the newest. Accept all late files.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables of `tallybook.schemas.TABLES` with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read the table as a streaming DataFrame, passing `options` to Spark's file source."""
        reader = self.spark.readStream.schema(TABLES[name]).options(
            **NO_FILE_AGE_LIMIT_OPTIONS, **options
        )
        # Streaming a single file requires a glob, but a glob breaks partition discovery on a directory.
        is_folder = Folder(self.spark, self.folder).has_folder(f"{name}.parquet")
        pattern = name if is_folder else f"{{{name}}}"
        return reader.parquet(f"{self.folder}/{pattern}.parquet").select(
            *TABLES[name].names
        )
