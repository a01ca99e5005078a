"""Constraint checks, upserts and analytics for the control totals ledger."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook import schemas
from tallybook.functions.numbers import (
    exact_sum,
    to_bigint_checked,
    null_to_zero,
    to_wide_decimal,
)
from tallybook.functions.text import empty_to_null
from tallybook.functions.times import (
    validate_period,
    is_valid_period,
    month_index,
    timestamp_ntz_literal,
)
from tallybook.operators.ordering import with_position
from tallybook.operators.projection import append_total_row
from tallybook.operators.reconcile import count_difference
from tallybook.vocabulary import LEDGER_STATUSES, MISMATCHED, PENDING

LEDGER_KEY = ("period", "database", "tabla")
SERIES_KEY = ("database", "tabla")
MAX_LENGTHS = {"database": 100, "tabla": 200, "run_id": 200}
BIGINT_MAX = 2**63 - 1
TOTALS = (
    "total_tablas",
    "tablas_ok",
    "tablas_discrepancia",
    "total_unloaded",
    "total_copied",
    "total_diferencia",
)


def add_difference_column(ledger_df: DataFrame) -> DataFrame:
    """Insert the derived `diferencia` column after the two count columns."""
    insert_at = ledger_df.columns.index("copied") + 1
    return ledger_df.select(
        *ledger_df.columns[:insert_at],
        count_difference().alias("diferencia"),
        *ledger_df.columns[insert_at:]
    )


def rebalance_by_period(df: DataFrame) -> DataFrame:
    """Repartition for a write by period, so small periods get one file and large ones are split."""
    return df.repartitionByRange(*LEDGER_KEY)


def check_constraints(df: DataFrame, as_of: datetime) -> DataFrame:
    """Fill the ledger's defaults and add `accepted`, `reasons` and `diferencia`.

    `reasons` is a comma-separated list of the columns that violate a constraint. A rejected row has
    a null difference and is reported as a discrepancy.
    """
    filled_df = df.withColumns(
        {
            "unloaded": null_to_zero("unloaded"),
            "copied": null_to_zero("copied"),
            "estatus": F.coalesce("estatus", F.lit(PENDING)),
            "fecha_ejecucion": F.coalesce(
                "fecha_ejecucion", timestamp_ntz_literal(as_of)
            ),
        }
    )
    violations = {
        "period": ~is_valid_period("period"),
        "database": F.isnull("database") | _exceeds_max_length("database"),
        "tabla": F.isnull("tabla") | _exceeds_max_length("tabla"),
        "run_id": _exceeds_max_length("run_id"),
        "estatus": ~F.col("estatus").isin(*LEDGER_STATUSES),
        "diferencia": F.abs(_decimal_difference()) > BIGINT_MAX,
    }
    reasons = F.concat_ws(
        ",", *[F.when(condition, column) for column, condition in violations.items()]
    )
    is_accepted = F.isnull("reasons")
    return filled_df.withColumn("reasons", empty_to_null(reasons)).withColumns(
        {
            "accepted": is_accepted,
            "diferencia": F.when(is_accepted, count_difference()),
            "estatus": F.when(is_accepted, F.col("estatus")).otherwise(MISMATCHED),
        }
    )


def upsert_rows(ledger_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert whole rows into the ledger. `updates_df` must have one row per key."""
    unchanged_df = ledger_df.join(
        updates_df.select(*LEDGER_KEY), list(LEDGER_KEY), "left_anti"
    )
    return updates_df.select(*schemas.LEDGER.names).unionByName(
        unchanged_df.select(*schemas.LEDGER.names)
    )


def add_merge_outcome(
    merged_df: DataFrame, existing_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Mark each row of the merged ledger as 'inserted', 'updated' or 'kept'."""
    join_keys = list(LEDGER_KEY)
    existing_keys_df = existing_df.select(*join_keys, F.lit("updated").alias("outcome"))
    outcomes_df = (
        updates_df.select(*join_keys)
        .join(existing_keys_df, join_keys, "left")
        .fillna({"outcome": "inserted"})
    )
    return merged_df.join(outcomes_df, join_keys, "left").fillna({"outcome": "kept"})


def compute_period_totals(ledger_df: DataFrame) -> DataFrame:
    """Compute the six `TOTALS` for each period.

    A row matches when its counts are equal, regardless of status. Opposite differences cancel in
    `total_diferencia`, so only `tablas_discrepancia` shows whether a period is fully reconciled.
    """
    counts_match = F.col("unloaded") == F.col("copied")
    return ledger_df.groupBy("period").agg(
        F.count("*").alias("total_tablas"),
        F.count_if(counts_match).alias("tablas_ok"),
        F.count_if(~counts_match).alias("tablas_discrepancia"),
        exact_sum("unloaded").alias("total_unloaded"),
        exact_sum("copied").alias("total_copied"),
        exact_sum(_decimal_difference()).alias("total_diferencia"),
    )


def summarize_ledger(ledger_df: DataFrame) -> DataFrame:
    """Return the period totals plus a grand total row, which is all zeros for an empty ledger."""
    grand_totals = [exact_sum(name).alias(name) for name in TOTALS]
    return append_total_row(compute_period_totals(ledger_df), "period", grand_totals)


def rank_discrepancies(ledger_df: DataFrame) -> DataFrame:
    """Rank rows with mismatched counts per period as `pos`, largest absolute difference first."""
    mismatched_df = ledger_df.where(F.col("unloaded") != F.col("copied")).withColumns(
        {
            "diferencia": count_difference(),
            "urgency": -to_bigint_checked(F.abs(_decimal_difference())),
        }
    )
    return with_position(
        mismatched_df, ["period"], ["urgency", "tabla", "database"]
    ).select(
        "period",
        "pos",
        "database",
        "tabla",
        "unloaded",
        "copied",
        "diferencia",
        "estatus",
        "fecha_ejecucion",
        "observaciones",
    )


def find_discrepancy_streaks(ledger_df: DataFrame) -> DataFrame:
    """Return one row per maximal run of consecutive months in which a table's counts differed."""
    # A table has one ledger row per month, so the window partitions are always small.
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("period")
    difference = _decimal_difference()
    return (
        ledger_df.where(
            (F.col("unloaded") != F.col("copied")) & is_valid_period("period")
        )
        .withColumn(
            "streak", month_index("period") - F.row_number().over(series_window)
        )
        .groupBy(*SERIES_KEY, "streak")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").cast("int").alias("month_count"),
            exact_sum(F.when(difference > 0, difference)).alias("missing_rows"),
            exact_sum(F.when(difference < 0, -difference)).alias("surplus_rows"),
        )
        .drop("streak")
    )


def forecast_volumes(
    ledger_df: DataFrame, period: str, min_months: int = 6
) -> DataFrame:
    """Fit a least-squares line to each table's declared counts and evaluate it at `period`.

    Pending rows are excluded. The fit uses exact integer arithmetic, scaled by its determinant,
    because floating-point rounding error would dominate the residuals of a large, stable table.
    """
    month_offset = month_index("period") - month_index(F.lit(validate_period(period)))
    points_df = ledger_df.where(
        (F.col("estatus") != PENDING) & is_valid_period("period")
    ).select(
        *SERIES_KEY,
        to_wide_decimal(month_offset).alias("x"),
        to_wide_decimal("unloaded").alias("y")
    )
    # A table has one ledger row per month, so the window partitions are always small.
    series_window = Window.partitionBy(*SERIES_KEY)
    x = F.col("x")
    y = F.col("y")
    n = F.count("*").over(series_window)
    sum_x, sum_y, sum_xx, sum_xy = (
        F.sum(term).over(series_window) for term in (x, y, x * x, x * y)
    )
    fitted_df = points_df.withColumns(
        {
            "month_count": n,
            "determinant": n * sum_xx - sum_x * sum_x,
            "slope": n * sum_xy - sum_x * sum_y,
            "intercept": sum_xx * sum_y - sum_x * sum_xy,
        }
    ).where(F.col("month_count") >= max(min_months, 3))

    def unscale(scaled: Column) -> Column:
        return scaled.cast("double") / F.col("determinant").cast("double")

    residual = unscale(
        y * F.col("determinant") - F.col("intercept") - F.col("slope") * x
    )
    return fitted_df.groupBy(*SERIES_KEY, "month_count").agg(
        F.max(unscale(F.col("slope"))).alias("monthly_growth"),
        F.max(unscale(F.col("intercept"))).alias("expected_unloaded"),
        F.sqrt(F.sum(residual * residual) / (F.col("month_count") - 2)).alias(
            "residual_sd"
        ),
    )


def _decimal_difference() -> Column:
    return to_wide_decimal("unloaded") - to_wide_decimal("copied")


def _exceeds_max_length(column: str) -> Column:
    return F.length(column) > MAX_LENGTHS[column]
