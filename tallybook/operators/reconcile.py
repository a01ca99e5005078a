"""Reconciliation of declared row counts against landed row counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.numbers import null_to_zero
from tallybook.functions.times import (
    validate_period,
    period_namespace,
    timestamp_ntz_literal,
)
from tallybook.operators.joins import salted_lookup_join
from tallybook.operators.manifests import DECLARATION_KEY, PRECEDENCE
from tallybook.operators.projection import select_max_per_key
from tallybook.run import Run
from tallybook.vocabulary import MATCHED, MISMATCHED

TABLE_KEY = ("period", "tabla")

# Ledger note prefixes, and the maximum length of the error message included in a note.
NOT_FOUND_NOTE = "Tabla no encontrada en "
COUNT_ERROR_NOTE = "Error al contar: "
MAX_ERROR_LENGTH = 200

NOT_FOUND = "not_found"
COUNT_ERROR = "count_error"


def count_table_rows(catalog_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the exact row count of each table in the catalog, with the columns of `TABLE_COUNT`.

    A table with a `read_error` gets a count of 0 and the truncated error message.
    """
    counts_df = landed_df.groupBy(*TABLE_KEY).count()
    return catalog_df.join(counts_df, list(TABLE_KEY), "left").select(
        *TABLE_KEY,
        null_to_zero(F.when(F.isnull("read_error"), F.col("count"))).alias("copied"),
        F.substring("read_error", 1, MAX_ERROR_LENGTH).alias("error"),
    )


def get_latest_declarations(declarations_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest arrival per period, database and table, breaking ties by content."""
    return select_max_per_key(declarations_df, DECLARATION_KEY, PRECEDENCE)


def attach_counts(declarations_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Join each declaration to its table's `copied`, adding a `problem` and note if it has no count.

    Table names must match exactly. The database is not part of the join key, so declarations from
    two databases may match the same table.
    """
    is_missing = F.isnull("copied")
    is_unreadable = F.isnotnull("error")
    note = F.when(
        is_missing, F.concat(F.lit(NOT_FOUND_NOTE), period_namespace("period"))
    ).when(
        is_unreadable,
        F.concat(F.lit(COUNT_ERROR_NOTE), F.substring("error", 1, MAX_ERROR_LENGTH)),
    )
    return salted_lookup_join(declarations_df, counts_df, TABLE_KEY).select(
        *declarations_df.columns,
        null_to_zero("copied").alias("copied"),
        F.when(is_missing, NOT_FOUND).when(is_unreadable, COUNT_ERROR).alias("problem"),
        note.alias("observaciones"),
    )


def parse_problem_from_note() -> Column:
    """Parse the `problem` code from a stored ledger row's note; null if there is none."""
    note = F.col("observaciones")
    return F.when(
        note.startswith(COUNT_ERROR_NOTE.removesuffix(": ")), COUNT_ERROR
    ).when(note.startswith(NOT_FOUND_NOTE.removesuffix(" en ")), NOT_FOUND)


def count_difference() -> Column:
    """Rows declared minus rows found, so positive when rows are missing; null beyond bigint."""
    return F.try_subtract("unloaded", "copied")


def compare_counts(declarations_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Apply `attach_counts` and add `diferencia` and `estatus`. Counts must match exactly."""
    status = F.when(F.col("unloaded") == F.col("copied"), MATCHED).otherwise(MISMATCHED)
    return attach_counts(declarations_df, counts_df).withColumns(
        {"diferencia": count_difference(), "estatus": status}
    )


def add_run_metadata(df: DataFrame, run: Run, period: str | None = None) -> DataFrame:
    """Add `schema_name`, `run_id` and `fecha_ejecucion`.

    A missing period defaults to `period` if given, otherwise to the month of the run.
    """
    default_period = F.lit(validate_period(period or run.period))
    resolved_period = (
        F.coalesce("period", default_period)
        if "period" in df.columns
        else default_period
    )
    return df.withColumn("period", resolved_period).withColumns(
        {
            "schema_name": period_namespace("period"),
            "run_id": F.lit(run.id),
            "fecha_ejecucion": timestamp_ntz_literal(run.time),
        }
    )
