"""Data quality plans that apply the rule catalog and incident register to the landed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.jobs import quality as jobs
from tallybook.operators import quality
from tallybook.operators.rules import ROW_KEY_COLUMNS, RuleSet
from tallybook.plans.registers import create_store_with_register
from tallybook.plans.settings import SNAPSHOT_RUN
from tallybook.registers import INCIDENTS
from tallybook.run import Run
from tallybook.scratch import materialize
from tallybook.sources.dataset import Dataset
from tallybook.sources.store import Store


def rules_apply(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Run the catalog's active rules over all landed rows and report each failure."""
    dataset = Dataset(spark, data_dir)
    landed_rows = dataset.read("landed_rows")
    catalog = dataset.read("quality_rules")
    findings = jobs.validate_rows(Store.temporary(spark), landed_rows, catalog, run)
    return findings.select(
        *ROW_KEY_COLUMNS, "id_incidencia", "severidad", "valor_incorrecto"
    )


def rule_scorecard(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Count the checked and failed rows per month and active rule."""
    dataset = Dataset(spark, data_dir)
    return RuleSet(dataset.read("quality_rules"), run.time).scorecard(
        dataset.read("landed_rows")
    )


def corrections_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace incorrect tax IDs with the values suggested in incidents and return the changes."""
    dataset = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    return jobs.correct_rows(
        store, dataset.read("landed_rows"), dataset.read("incidents")
    ).select(
        *ROW_KEY_COLUMNS,
        F.col("old_value").alias("old_rfc"),
        F.col("rfc").alias("new_rfc"),
        F.col("corrected_by").alias("id_bitacora"),
    )


def quality_cycle(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Validate, correct and revalidate rows, then publish those with no high-severity failures."""
    dataset = Dataset(spark, data_dir)
    inputs = (
        dataset.read(name) for name in ("landed_rows", "quality_rules", "incidents")
    )
    return jobs.run_quality_cycle(Store.temporary(spark), *inputs, run)


def findings_to_incidents(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Open incidents for the rule failures that the register does not track yet."""
    dataset = Dataset(spark, data_dir)
    findings = RuleSet(dataset.read("quality_rules"), run.time).findings(
        dataset.read("landed_rows")
    )
    return jobs.open_incidents(
        create_store_with_register(dataset, INCIDENTS), materialize(findings), run
    )


def findings_triage(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Open an incident for each untracked rule failure and assign its scope and owner."""
    dataset = Dataset(spark, data_dir)
    inputs = (
        dataset.read(name) for name in ("landed_rows", "quality_rules", "staff_users")
    )
    return jobs.triage_findings(
        create_store_with_register(dataset, INCIDENTS), *inputs, run
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Count the rows that pending rule changes would block or release, per month and branch."""
    dataset = Dataset(spark, data_dir)
    inputs = (
        dataset.read(name)
        for name in ("landed_rows", "quality_rules", "register_calls")
    )
    return jobs.preview_rule_changes(*inputs, run)


def incident_reprocess_close(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Close tax ID incidents whose incorrect value is absent from the policy's latest month."""
    dataset = Dataset(spark, data_dir)
    store = create_store_with_register(dataset, INCIDENTS)
    return jobs.close_reprocessed_incidents(store, dataset.read("landed_rows"), run)


def reporting_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether open high-severity incidents block reporting for each month and branch."""
    dataset = Dataset(spark, data_dir)
    return quality.evaluate_reporting_gate(
        dataset.read("landed_rows"), dataset.read("incidents")
    )
