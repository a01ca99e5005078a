"""Skew-resistant `row_number`, `lag` and `lead` for groups of any size.

A plain window sorts each group in a single task. Here the rows are range-partitioned into slices
by group and sort key, so a large group spans many slices. Windows run within a slice and need only
one carry-over row per slice boundary from the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tallybook.functions.numbers import null_to_zero
from tallybook.scratch import materialize

SLICE_COL = "_slice"
GLOBAL_GROUP_COL = "_one_group"
CARRY_COL = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, ascending with nulls first."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition `df` into slices. `order_by` must be unique within each group."""
        sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COL, F.spark_partition_id()
        )
        if not keys:
            sliced_df = sliced_df.withColumn(GLOBAL_GROUP_COL, F.lit(0))
            keys = [GLOBAL_GROUP_COL]
        # Spark resamples the range boundaries on each evaluation, so materialize the slices once.
        return cls(materialize(sliced_df), tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far, excluding internal helper columns."""
        return self.sliced.drop(SLICE_COL, GLOBAL_GROUP_COL)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Later row numbers and lag/lead values ignore the dropped rows."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_position(self, output_col: str) -> "OrderedGroups":
        """Add a 1-based bigint row number within each group."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self._with_carry(F.count("*"), F.sum(CARRY_COL).over(preceding_slices))
        position = F.row_number().over(self._within_slice()) + null_to_zero(CARRY_COL)
        return replace(self, sliced=df.withColumn(output_col, position).drop(CARRY_COL))

    def with_previous(self, output_col: str, *columns: str) -> "OrderedGroups":
        """Add the given columns of the preceding row as a struct; null in a group's first row."""
        return self._with_neighbour(output_col, F.struct(*columns), F.lag, F.max_by)

    def with_next(self, output_col: str, *columns: str) -> "OrderedGroups":
        """Add the given columns of the following row as a struct; null in a group's last row."""
        return self._with_neighbour(output_col, F.struct(*columns), F.lead, F.min_by)

    def _with_neighbour(
        self,
        output_col: str,
        value: Column,
        offset_fn: Callable,
        boundary_agg_fn: Callable,
    ) -> "OrderedGroups":
        boundary_value = boundary_agg_fn(value, F.struct(*self.order))
        df = self._with_carry(
            boundary_value, offset_fn(CARRY_COL).over(self._across_slices())
        )
        neighbour = F.coalesce(offset_fn(value).over(self._within_slice()), CARRY_COL)
        return replace(
            self, sliced=df.withColumn(output_col, neighbour).drop(CARRY_COL)
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(SLICE_COL, *self.keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COL)

    def _with_carry(self, agg_expr: Column, carry_expr: Column) -> DataFrame:
        """Aggregate per slice and group, evaluate `carry_expr` across slices, and join it back.

        Only one group can span a boundary, so there are fewer carry-over rows than slices.
        """
        slice_group_key = F.struct(SLICE_COL, *self.keys)
        carry_df = (
            self.sliced.groupBy(SLICE_COL, *self.keys)
            .agg(agg_expr.alias(CARRY_COL))
            .select(slice_group_key.alias("_share"), carry_expr.alias(CARRY_COL))
            .where(F.isnotnull(CARRY_COL))
        )
        joined_df = self.sliced.join(
            F.broadcast(carry_df), slice_group_key == F.col("_share"), "left"
        )
        return joined_df.drop("_share")


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str = "pos"
) -> DataFrame:
    """Add a `row_number` per `keys` by `order_by`, without sorting a large group in one task."""
    return OrderedGroups.of(df, keys, order_by).with_position(output_col).rows
