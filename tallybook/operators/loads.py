"""Load metrics and diagnostics derived from landed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.numbers import null_to_zero
from tallybook.functions.text import empty_to_null
from tallybook.functions.times import at_hour, period_start_date, to_period
from tallybook.operators.joins import salted_lookup_join
from tallybook.operators.projection import append_total_row
from tallybook.operators.reconcile import TABLE_KEY
from tallybook.vocabulary import OFFICE_TIME_ZONE

FIRST_LOAD = 1

# Month-end close schedule: prepare on the last day of the month, validate on the next day.
PREPARE_HOUR = 23
VALIDATE_HOUR = 8

# 2**15 sketch entries: exact below that many values, about 0.55% standard error above.
SKETCH_SIZE_LOG2 = 15


def add_closing_calendar(
    df: DataFrame, utc_time_col: str, time_zone: str = OFFICE_TIME_ZONE
) -> DataFrame:
    """Add closing calendar columns for the local month of a UTC timestamp, all in local time."""
    local_date = F.to_date("started_local")
    return df.withColumn(
        "started_local", _convert_timezone(utc_time_col, "UTC", time_zone)
    ).withColumns(
        {
            "calendar_period": to_period(local_date),
            "is_month_end": local_date == F.last_day(local_date),
            "prepare_at": at_hour(F.last_day(local_date), PREPARE_HOUR),
            "validate_at": _validation_time(local_date),
        }
    )


def build_load_calendar(
    landed_df: DataFrame, time_zone: str = OFFICE_TIME_ZONE
) -> DataFrame:
    """Return one row per load, with closing calendar columns based on its start time."""
    loads_df = landed_df.groupBy(*TABLE_KEY, "load_no").agg(
        F.min("loaded_at").alias("started")
    )
    return add_closing_calendar(loads_df, "started", time_zone).drop("started")


def diagnose_loads(
    landed_df: DataFrame, time_zone: str = OFFICE_TIME_ZONE
) -> DataFrame:
    """Compute per-table metrics for a surplus (superseded loads, duplicates) or shortfall (late rows)."""
    deadline = _convert_timezone(
        _validation_time(period_start_date("period")), time_zone, "UTC"
    )
    load_stats_df = landed_df.groupBy(*TABLE_KEY, "load_no").agg(
        F.count("*").alias("load_rows"),
        F.count("record_id").alias("identified"),
        F.count_if(F.col("loaded_at") > deadline).alias("late"),
    )
    table_stats_df = load_stats_df.groupBy(*TABLE_KEY).agg(
        F.sum("load_rows").alias("total_rows"),
        F.count("*").alias("loads"),
        F.max_by("load_rows", "load_no").alias("latest_rows"),
        F.sum("identified").alias("identified"),
        F.sum("late").alias("late_rows"),
    )
    distinct_counts_df = landed_df.groupBy(*TABLE_KEY).agg(
        F.count_distinct("record_id").alias("distinct_records")
    )
    return table_stats_df.join(distinct_counts_df, list(TABLE_KEY)).select(
        *TABLE_KEY,
        "total_rows",
        "loads",
        (F.col("total_rows") - F.col("latest_rows")).alias("superseded_rows"),
        "distinct_records",
        (F.col("total_rows") - F.col("identified")).alias("unidentified_rows"),
        (F.col("identified") - F.col("distinct_records")).alias("repeated_rows"),
        "late_rows",
    )


def summarize_load_progress(landed_df: DataFrame) -> DataFrame:
    """Return each table's row count, latest load and load time range. Supports streaming input."""
    return landed_df.groupBy(*TABLE_KEY).agg(
        F.count("*").alias("copied"),
        F.max("load_no").alias("latest_load"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def find_reloaded_tables(landed_df: DataFrame) -> DataFrame:
    """Return the tables that were loaded more than once, with `latest_load` and `stored_rows`."""
    return (
        landed_df.groupBy(*TABLE_KEY)
        .agg(F.max("load_no").alias("latest_load"), F.count("*").alias("stored_rows"))
        .where(F.col("latest_load") > FIRST_LOAD)
    )


def filter_to_latest_loads(landed_df: DataFrame, reloaded_df: DataFrame) -> DataFrame:
    """Return the rows from the latest load of each table found by `find_reloaded_tables`."""
    latest_loads_df = reloaded_df.select(
        *TABLE_KEY, F.col("latest_load").alias("load_no")
    )
    # This predicate is pushed down to the scan, which then skips the files of first loads.
    candidates_df = landed_df.where(F.col("load_no") > FIRST_LOAD)
    return salted_lookup_join(
        candidates_df, latest_loads_df, latest_loads_df.columns, "inner"
    ).select(*landed_df.columns)


def estimate_distinct_counts(landed_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct policies and tax ids, per period and overall.

    Theta sketches keep the smallest hashes seen, so an estimate depends only on the set of values,
    not on their order or duplicates. The overall estimates come from merging the monthly sketches.
    """
    metric_columns = {"policies": "poliza_id_nk", "tax_ids": "rfc"}
    monthly_df = landed_df.groupBy("period").agg(
        F.count("*").alias("total_rows"),
        *[
            F.theta_sketch_agg(empty_to_null(column), SKETCH_SIZE_LOG2).alias(name)
            for name, column in metric_columns.items()
        ],
    )
    grand_totals = [
        null_to_zero(F.sum("total_rows")).alias("total_rows"),
        *[
            F.theta_union_agg(name, SKETCH_SIZE_LOG2).alias(name)
            for name in metric_columns
        ],
    ]
    estimates = {name: F.theta_sketch_estimate(name) for name in metric_columns}
    return append_total_row(monthly_df, "period", grand_totals).withColumns(estimates)


def _validation_time(day_in_month: Column) -> Column:
    return at_hour(F.date_add(F.last_day(day_in_month), 1), VALIDATE_HOUR)


def _convert_timezone(timestamp: Column | str, from_zone: str, to_zone: str) -> Column:
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), timestamp)
