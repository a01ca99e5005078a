"""Dashboard KPIs and severity predictions from a model trained on historical triage."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs import insights
from tallybook.operators import indicators
from tallybook.plans.settings import SNAPSHOT_RUN
from tallybook.run import Run
from tallybook.sources.dataset import Dataset
from tallybook.sources.store import Store

INCIDENT_CHARTS = {"incidents_by_branch": "ramo", "incidents_by_phase": "fase_proceso"}
REQUEST_CHARTS = {"requests_by_status": "status"}
TRAINING_CUTOFF = datetime(2023, 12, 1)


def dashboard_headline_refresh(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Refresh the headline KPI tiles, overall and per business line."""
    data = Dataset(spark, data_dir)
    return insights.refresh_headline(
        Store.temporary(spark), data.read("work_requests"), data.read("incidents"), run
    )


def dashboard_scope_refresh(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Refresh the KPI tiles for each filter combination of line, branch, sub-branch and product."""
    data = Dataset(spark, data_dir)
    return insights.refresh_scope_tiles(
        Store.temporary(spark), data.read("work_requests"), data.read("incidents"), run
    )


def kpi_attention_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean incident resolution time in days and its month-over-month change."""
    return indicators.compute_attention_time(_read_incidents(spark, data_dir))


def attention_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of incident resolution time per severity."""
    return indicators.compute_attention_quantiles(_read_incidents(spark, data_dir))


def kpi_remediation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of incidents that have been resolved, by detection month."""
    return indicators.remediation_rate(_read_incidents(spark, data_dir))


def kpi_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and shares of incidents by branch and by phase, and of requests by status."""
    data = Dataset(spark, data_dir)
    incident_distribution_df = indicators.compute_distribution(
        data.read("incidents"), INCIDENT_CHARTS
    )
    return incident_distribution_df.union(
        indicators.compute_distribution(data.read("work_requests"), REQUEST_CHARTS)
    )


def kpi_owner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the workload and health status per owner and business line."""
    data = Dataset(spark, data_dir)
    return indicators.compute_owner_workload(
        data.read("work_requests"), data.read("incidents")
    )


def kpi_scope_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incident metrics by line, branch, sub-branch and product, with a grand total."""
    return indicators.compute_scope_rollup(_read_incidents(spark, data_dir))


def incident_backlog_daily(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Compute daily opened, closed and backlog counts by severity.

    The date range starts on the first day of the run's month in the previous year.
    """
    today = run.time.date()
    start_date = date(today.year - 1, today.month, 1)
    return indicators.compute_daily_backlog(
        _read_incidents(spark, data_dir), start_date, today
    )


def incident_severity_model(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a severity for recent incidents and for those without a valid one."""
    store = Store.temporary(spark)
    return insights.suggest_severities(
        store, _read_incidents(spark, data_dir), training_cutoff
    )


def _read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("incidents")
