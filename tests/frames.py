"""Helpers for creating and collecting small test DataFrames."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.run import Run

NOW = datetime(2024, 2, 15, 12)
RUN = Run.start(time=NOW)


def create_arrow_table(schema: StructType, rows) -> pa.Table:
    """Create an Arrow table from dicts or tuples of the leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from rows in any format that `create_arrow_table` accepts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as plain dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(
        rows,
        key=lambda row: [(value is not None, _to_sortable(value)) for value in row],
    )


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect all rows into a dict indexed by the `key` column, which must be unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _to_sortable(value):
    return repr(value) if isinstance(value, dict | list) else value
