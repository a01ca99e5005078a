"""Overflow-safe arithmetic on row counts, which may approach the limits of bigint."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(count: Column | str) -> Column:
    """Cast the count to decimal(38,0) so that sums and differences of bigints cannot overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def to_bigint_checked(value: Column) -> Column:
    """Cast to bigint, failing the job on overflow regardless of the session's ANSI mode."""
    count = value.try_cast("bigint")
    overflow = F.raise_error(
        F.concat(F.lit("Figure beyond bigint: "), value.cast("string"))
    )
    return F.when(count.isNotNull() | value.isNull(), count).otherwise(overflow)


def exact_sum(count: Column | str) -> Column:
    """Return the sum as a bigint, or 0 for no rows. Only the total must fit, not partial sums."""
    return to_bigint_checked(F.coalesce(F.sum(to_wide_decimal(count)), F.lit(0)))


def null_to_zero(count: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(count, F.lit(0))


def page_number(position_col: str, page_size: int) -> Column:
    """Return the 1-based page number for a 1-based row position."""
    return F.ceil(F.col(position_col) / page_size)


def format_thousands(count: Column | str) -> Column:
    """Format the count with commas as thousands separators."""
    return F.format_number(count, 0)
