"""Bulk edits from typed rows, each written to a copy of the dataset's register and read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.jobs.registers import apply_bulk_edit
from tallybook.operators import changes, views
from tallybook.operators.documents import ingest_documents
from tallybook.operators.incidents import propose_owners, find_redundant_incidents
from tallybook.plans.registers import create_store_with_register
from tallybook.plans.settings import SNAPSHOT_RUN
from tallybook.registers import INCIDENTS, USERS
from tallybook.run import Run
from tallybook.sources.dataset import Dataset


def insert_if_absent(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Insert valid archived incidents whose key is not already in the register."""
    data = Dataset(spark, data_dir)
    archived_df, _ = ingest_documents(data.read("stored_docs"), INCIDENTS)

    def insert_archived(current_df: DataFrame) -> changes.BulkEdit:
        return changes.insert_if_absent(current_df, archived_df, INCIDENTS, run.time)

    store = create_store_with_register(data, INCIDENTS)
    return views.flatten_incidents(
        apply_bulk_edit(store, INCIDENTS, insert_archived, run.id)
    )


def replace_by_key(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Upsert valid archived users into the register, overwriting rows with the same key."""
    data = Dataset(spark, data_dir)
    archived_df, _ = ingest_documents(data.read("stored_docs"), USERS)

    def upsert_archived(current_df: DataFrame) -> changes.BulkEdit:
        return changes.upsert_by_key(current_df, archived_df, USERS, run.time)

    return views.flatten_users(
        apply_bulk_edit(
            create_store_with_register(data, USERS), USERS, upsert_archived, run.id
        )
    )


def update_by_key(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Assign each unassigned open incident to its proposed owner with a partial update."""
    data = Dataset(spark, data_dir)

    def assign_owners(current_df: DataFrame) -> changes.BulkEdit:
        owners_df = (
            propose_owners(current_df, data.read("staff_users"))
            .where(F.col("candidates") > 0)
            .select("id_bitacora", F.col("proposed_owner").alias("usuario_atencion"))
        )
        return changes.update_by_key(
            current_df, owners_df, INCIDENTS, run.time, ["usuario_atencion"]
        )

    store = create_store_with_register(data, INCIDENTS)
    return views.flatten_incidents(
        apply_bulk_edit(store, INCIDENTS, assign_owners, run.id)
    )


def soft_delete(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Soft-delete duplicate open incidents, keeping the most severe one for each finding."""

    def soft_delete_duplicates(current_df: DataFrame) -> changes.BulkEdit:
        return changes.soft_delete(
            current_df, find_redundant_incidents(current_df), INCIDENTS, run.time
        )

    store = create_store_with_register(Dataset(spark, data_dir), INCIDENTS)
    return views.flatten_incidents(
        apply_bulk_edit(store, INCIDENTS, soft_delete_duplicates, run.id)
    )
