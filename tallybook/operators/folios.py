"""Generate request ids of the form PED-<year>-<folio>; the folio is a per-year sequence number."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.numbers import null_to_zero
from tallybook.operators.ordering import with_position

ID_PATTERN = r"\APED-([0-9]{4})-([0-9]{1,18})\z"
ID_FORMAT = "PED-%d-%03d"


def get_next_folios(requests: DataFrame, years: Iterable[int]) -> DataFrame:
    """Return each year's highest folio (0 if none) and next request id. Gaps are not reused."""
    folio_year = F.explode(F.lit(list(years)).cast("array<int>")).alias("folio_year")
    return _with_last_folio(
        requests.sparkSession.range(1).select(folio_year), requests
    ).withColumn("next_id", _format_request_id(F.col("last_folio") + 1))


def assign_folios(
    requests: DataFrame, drafts: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign each draft the next `folio` and `id_pedimento` in its `folio_year`, by `order_by`."""
    numbered = with_position(drafts, ["folio_year"], order_by, "turn")
    folio = F.col("last_folio") + F.col("turn")
    return _with_last_folio(numbered, requests).select(
        *drafts.columns,
        folio.alias("folio"),
        _format_request_id(folio).alias("id_pedimento")
    )


def _with_last_folio(df: DataFrame, requests: DataFrame) -> DataFrame:
    year, folio = (
        F.regexp_extract("id_pedimento", ID_PATTERN, group) for group in (1, 2)
    )
    last_folios = requests.groupBy(year.try_cast("int").alias("folio_year")).agg(
        F.max(folio.try_cast("bigint")).alias("last_folio")
    )
    # Safe to broadcast: there are at most 10,000 four-digit years.
    return df.join(F.broadcast(last_folios), "folio_year", "left").withColumn(
        "last_folio", null_to_zero("last_folio")
    )


def _format_request_id(folio: Column) -> Column:
    return F.format_string(ID_FORMAT, "folio_year", folio)
