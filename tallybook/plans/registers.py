"""Plans that load and maintain the registers, working on copies of the dataset's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.text import null_to_empty
from tallybook.jobs import registers as jobs
from tallybook.operators import changes, folios, history, views
from tallybook.operators.documents import DELETE
from tallybook.plans.settings import SNAPSHOT_RUN
from tallybook.registers import (
    EDITABLE_REGISTERS,
    INCIDENTS,
    REQUESTS,
    RULES,
    USERS,
    Register,
)
from tallybook.run import Run
from tallybook.scratch import materialize
from tallybook.sources.dataset import Dataset
from tallybook.sources.store import Store


def incident_docs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw incident documents into a typed register, handling schema drift."""
    return views.flatten_incidents(
        _ingest_documents(Dataset(spark, data_dir), INCIDENTS)
    )


def request_docs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw work-request documents into a typed register, handling schema drift."""
    return views.flatten_requests(_ingest_documents(Dataset(spark, data_dir), REQUESTS))


def rule_docs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rule documents into a typed catalog, handling schema drift."""
    return views.flatten_rules(_ingest_documents(Dataset(spark, data_dir), RULES))


def user_docs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw user documents, with their nested responsibilities, into a typed register."""
    return views.flatten_users(_ingest_documents(Dataset(spark, data_dir), USERS))


def register_call_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted record against its register's schema and report rejection reasons."""
    calls = Dataset(spark, data_dir).read("register_calls")
    return jobs.quarantine_invalid_calls(Store.temporary(spark), calls, SNAPSHOT_RUN.id)


def records_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid submitted incident as a typed record with defaults applied."""
    calls = Dataset(spark, data_dir).read("register_calls")
    incident_changes = changes.changes_from_calls(calls, INCIDENTS)
    has_valid_record = F.isnull("reason") & (F.col("verb") != DELETE)
    records = incident_changes.where(has_valid_record).select("call_id", "record.*")
    return views.flatten_incidents(records).distinct()


def incident_register_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending creates, full updates and soft deletes to the incident register."""
    return views.flatten_incidents(
        _apply_register_calls(Dataset(spark, data_dir), INCIDENTS)
    )


def request_register_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending creates, full updates and cancellations to the work-request register."""
    return views.flatten_requests(
        _apply_register_calls(Dataset(spark, data_dir), REQUESTS)
    )


def rule_register_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending calls to the rule catalog, keeping the status and active flag in sync."""
    return views.flatten_rules(_apply_register_calls(Dataset(spark, data_dir), RULES))


def user_register_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending upserts, full updates and deactivations to the user register."""
    return views.flatten_users(_apply_register_calls(Dataset(spark, data_dir), USERS))


def register_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pending call as applied, invalid, conflicting or targeting an unknown key."""
    dataset = Dataset(spark, data_dir)
    calls = changes.with_record_keys(
        dataset.read("register_calls"), list(EDITABLE_REGISTERS.values())
    )
    distinct_calls = materialize(calls.drop("target_id", "body", "document").distinct())
    current_by_entity = {
        entity: dataset.read(register.table)
        for entity, register in EDITABLE_REGISTERS.items()
    }
    return changes.with_outcomes(distinct_calls, current_by_entity).select(
        "call_id", "entity", "verb", "record_key", "outcome"
    )


def comment_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly posted comments and return the full log, with each comment's origin."""
    dataset = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    jobs.import_comments(store, dataset.read("request_comments"))
    comment_log = jobs.append_comments(
        store, dataset.read("register_calls"), SNAPSHOT_RUN.id
    )
    return comment_log.select(
        F.when(F.isnull("call_id"), "stored").otherwise("new").alias("origin"),
        F.coalesce(F.col("call_id").cast("string"), "id_comentario").alias("source_id"),
        "*",
    ).drop("call_id")


def user_scope_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's responsibilities after applying pending additions and removals."""
    dataset = Dataset(spark, data_dir)
    store = create_store_with_register(dataset, USERS)
    users = jobs.apply_scope_edits(
        store, dataset.read("register_calls"), SNAPSHOT_RUN.id
    )
    responsibilities = null_to_empty(views.format_responsibilities("responsabilidades"))
    return users.select("id_usuario", responsibilities.alias("duties"), "edits_applied")


def status_change_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply status edits to incidents, updating the status timestamp only if the status changes."""
    dataset = Dataset(spark, data_dir)
    return history.apply_status_changes(
        dataset.read("incidents"), dataset.read("register_calls")
    )


def incident_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's status history, with the validity interval of each status."""
    dataset = Dataset(spark, data_dir)
    return jobs.rebuild_status_history(
        Store.temporary(spark),
        dataset.read("incidents"),
        dataset.read("register_calls"),
    )


def next_folio(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Return the next available request ID per year, from two years ago through next year."""
    years = range(run.time.year - 2, run.time.year + 2)
    return folios.get_next_folios(Dataset(spark, data_dir).read("work_requests"), years)


def assign_folios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to drafts, continuing from the highest ID of the year received."""
    dataset = Dataset(spark, data_dir)
    drafts = (
        dataset.read("register_calls")
        .where(F.col("entity") == "draft")
        .select("call_id", "received_at", F.year("received_at").alias("folio_year"))
        .distinct()
    )
    numbered_drafts = folios.assign_folios(
        dataset.read("work_requests"), drafts, ["received_at", "call_id"]
    )
    return numbered_drafts.drop("received_at")


def create_store_with_register(dataset: Dataset, register: Register) -> Store:
    """Create a temporary store containing a copy of one of the dataset's registers."""
    store = Store.temporary(dataset.spark)
    jobs.import_register(store, register, dataset.read(register.table))
    return store


def _ingest_documents(dataset: Dataset, register: Register) -> DataFrame:
    store = Store.temporary(dataset.spark)
    return jobs.load_documents(
        store, register, dataset.read("stored_docs"), SNAPSHOT_RUN.id
    )


def _apply_register_calls(dataset: Dataset, register: Register) -> DataFrame:
    store = create_store_with_register(dataset, register)
    return jobs.apply_calls(
        store, register, dataset.read("register_calls"), SNAPSHOT_RUN.id
    )
