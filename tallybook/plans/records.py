"""Operational views and audits of the incident, comment and user registers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators import comments, incidents, links, users, views
from tallybook.operators.joins import union_all
from tallybook.plans.settings import SNAPSHOT_RUN
from tallybook.registers import RULES, USERS
from tallybook.run import Run
from tallybook.sources.dataset import Dataset


def incidents_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all incidents into a work queue, most severe first."""
    incidents_df = Dataset(spark, data_dir).read("incidents")
    return incidents.build_work_queue(incidents_df.select("id_bitacora", "severidad"))


def incident_age(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Return each incident's age in whole days since detection."""
    age_days = incidents.age_in_days(run.time).alias("age_days")
    incidents_df = Dataset(spark, data_dir).read("incidents")
    return incidents_df.select("id_bitacora", "status", "fec_deteccion", age_days)


def incident_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate incidents, each with the ID of the first occurrence."""
    return incidents.find_duplicate_incidents(
        Dataset(spark, data_dir).read("incidents")
    )


def incident_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an owner for each unassigned open incident based on user responsibilities."""
    dataset = Dataset(spark, data_dir)
    return incidents.propose_owners(
        dataset.read("incidents"), dataset.read("staff_users")
    )


def comment_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's comments, numbered in chronological order."""
    return comments.build_comment_threads(
        Dataset(spark, data_dir).read("request_comments")
    )


def tags_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the free-text tags of rules and users."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        views.normalize_tags(
            dataset.read(register.table), register.key, tags_column
        ).select(F.lit(register.entity).alias("entity"), "*")
        for register, tags_column in ((RULES, "tags_config"), (USERS, "tags"))
    )


def user_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored users that fail form validation, with one row per reason."""
    return users.find_form_violations(Dataset(spark, data_dir).read("staff_users"))


def user_scope_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's responsibilities as a short label."""
    return users.summarize_scopes(Dataset(spark, data_dir).read("staff_users"))


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the registers with no matching request, user or landed policy."""
    dataset = Dataset(spark, data_dir)
    return links.find_dangling_references(
        incidents=dataset.read("incidents"),
        requests=dataset.read("work_requests"),
        comments=dataset.read("request_comments"),
        users=dataset.read("staff_users"),
        landed_rows=dataset.read("landed_rows"),
    )
