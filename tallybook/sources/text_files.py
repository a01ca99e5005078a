"""Human-readable output files: CSV exports and text reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallybook import schemas
from tallybook.files import Folder
from tallybook.functions.numbers import page_number
from tallybook.functions.text import BYTE_ORDER_MARK
from tallybook.sources.tables import create_empty_df

LINES_PER_PAGE = 100_000

# RFC 4180 quoting. By default Spark escapes quotes with a backslash and trims values.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CsvStyle:
    """CSV formatting options. A byte-order mark makes spreadsheets read the file as UTF-8."""

    byte_order_mark: bool = False
    quote_all: bool = False
    header_when_empty: bool = False


def write_csv(df: DataFrame, output_dir: str, style: CsvStyle) -> None:
    """Write string columns as UTF-8 CSV to a new directory. Each part file is self-contained."""
    if not style.header_when_empty and df.isEmpty():
        return
    if style.byte_order_mark:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    df.write.options(**CSV_OPTIONS).csv(
        output_dir, quoteAll=style.quote_all, emptyValue='""' if style.quote_all else ""
    )


def read_csv(spark: SparkSession, input_dir: str, columns: list[str]) -> DataFrame:
    """Read a CSV export as string columns. Return an empty DataFrame if it has no files."""
    schema = schemas.record(**dict.fromkeys(columns, schemas.TEXT))
    if not Folder(spark, input_dir).names():
        return create_empty_df(spark, schema)
    return (
        spark.read.options(**CSV_OPTIONS)
        .csv(input_dir, schema, multiLine=True)
        .fillna("")
    )


def write_documents(lines_df: DataFrame, output_dir: str) -> None:
    """Write one text document per `period` to a new directory, ordering `line_text` by `line_no`.

    A document of up to `LINES_PER_PAGE` lines is written as one file. Longer documents may be split
    across several files, ordered by file name.
    """
    (
        lines_df.repartitionByRange("period", page_number("line_no", LINES_PER_PAGE))
        .sortWithinPartitions("period", "line_no")
        .select("period", "line_text")
        .write.partitionBy("period")
        .text(output_dir, lineSep="\n")
    )
