"""Reports and analyses of the stored ledger."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import ledger
from tallybook.operators.reports import Report
from tallybook.plans.settings import SNAPSHOT_RUN
from tallybook.run import Run
from tallybook.scratch import new_scratch_path
from tallybook.sources.dataset import Dataset
from tallybook.sources.text_files import write_documents


def discrepancies_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's mismatched tables by absolute row count difference, largest first."""
    return ledger.rank_discrepancies(_read_ledger(spark, data_dir))


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and mismatched tables and declared and loaded rows, per month and overall."""
    return ledger.summarize_ledger(_read_ledger(spark, data_dir))


def report_text(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Write each month's text report and return the lines of its table."""
    report = Report.of(_read_ledger(spark, data_dir))
    write_documents(
        report.text_document(run.time), new_scratch_path(spark, "text-reports")
    )
    return report.text_table()


def report_html(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Write each month's HTML report and return the rows of its table."""
    report = Report.of(_read_ledger(spark, data_dir))
    write_documents(
        report.html_document(run.time), new_scratch_path(spark, "html-reports")
    )
    return report.html_table()


def discrepancy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's streaks of consecutive months with mismatched row counts."""
    return ledger.find_discrepancy_streaks(_read_ledger(spark, data_dir))


def load_volume_forecast(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Fit each table's monthly trend and forecast the row count in its next manifest."""
    return ledger.forecast_volumes(_read_ledger(spark, data_dir), run.period)


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("control_ledger")
