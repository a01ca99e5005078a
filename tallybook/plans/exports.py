"""CSV exports of the dataset's registers. Each plan writes its files and reads them back."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs import exports
from tallybook.plans.settings import SNAPSHOT_RUN
from tallybook.run import Run
from tallybook.scratch import new_scratch_path
from tallybook.sources.dataset import Dataset

BUSINESS_LINE = "Personas"


def export_incidents(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Export all incidents for auditing, including each incident's age."""
    incidents_df = Dataset(spark, data_dir).read("incidents")
    return exports.export_incidents(
        incidents_df, new_scratch_path(spark, "export"), run.time
    )


def export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all work requests."""
    requests_df = Dataset(spark, data_dir).read("work_requests")
    return exports.export_requests(requests_df, new_scratch_path(spark, "export"))


def export_rules(
    spark: SparkSession, data_dir: str, business_line: str = BUSINESS_LINE
) -> DataFrame:
    """Export the quality rules for the given business line."""
    rules_df = Dataset(spark, data_dir).read("quality_rules")
    return exports.export_rules(
        rules_df, new_scratch_path(spark, "export"), linea_producto=business_line
    )


def export_users(
    spark: SparkSession, data_dir: str, business_line: str = BUSINESS_LINE
) -> DataFrame:
    """Export the users with a responsibility in the given business line."""
    users_df = Dataset(spark, data_dir).read("staff_users")
    return exports.export_users(
        users_df, new_scratch_path(spark, "export"), linea_negocio=business_line
    )
