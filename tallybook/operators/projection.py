"""Reusable projection and aggregation helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values.

    After a plain `withColumns`, predicate pushdown inlines the whole expression wherever the column
    is referenced. The optimizer does not push these predicates through a generator.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.withColumn("_row", columns_struct).select(
        *df.columns, F.inline(F.array("_row"))
    )


def select_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key.

    Unlike a ranking window, this partially aggregates before the shuffle, so hot keys cause no skew.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*non_key_cols), F.struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(max_row).select(*keys, "_winner.*").select(*df.columns)


def append_total_row(
    aggregated_df: DataFrame, key_col: str, total_exprs: Sequence[Column]
) -> DataFrame:
    """Append a grand total row to aggregated rows, marked by `is_total` and an empty key.

    Unlike `rollup`, this produces the total row even when the input is empty.
    """
    total_df = aggregated_df.agg(
        F.lit(True).alias("is_total"), F.lit("").alias(key_col), *total_exprs
    )
    return aggregated_df.select(F.lit(False).alias("is_total"), "*").unionByName(
        total_df
    )
