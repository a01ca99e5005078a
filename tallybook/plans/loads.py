"""Timing and data quality analyses of the loads in `landed_rows`."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import loads
from tallybook.sources.dataset import Dataset


def close_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each load to the monthly close calendar, in the business time zone."""
    return loads.build_load_calendar(Dataset(spark, data_dir).read("landed_rows"))


def load_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count superseded, duplicate and late-arriving rows for each landed table."""
    return loads.diagnose_loads(Dataset(spark, data_dir).read("landed_rows"))


def landed_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct policy and tax ID counts as control totals to supplement row counts."""
    return loads.estimate_distinct_counts(Dataset(spark, data_dir).read("landed_rows"))
