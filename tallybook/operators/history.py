"""Track incident status changes over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.numbers import null_to_zero
from tallybook.operators.changes import APPLIED, changes_from_calls, with_outcomes
from tallybook.operators.documents import DELETE, UPDATE
from tallybook.operators.joins import union_all
from tallybook.operators.ordering import OrderedGroups
from tallybook.registers import INCIDENTS
from tallybook.scratch import materialize


def build_status_history(incidents: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per incident status interval (SCD Type 2), starting from the stored state."""
    updates = _get_applied_status_updates(incidents, calls)
    intervals = (
        _get_status_intervals(incidents, updates)
        .with_position("spell_no")
        .with_next("following", "valid_from")
        .rows.select(
            "id_bitacora",
            F.col("spell_no").cast("int"),
            "status",
            "valid_from",
            F.col("following.valid_from").alias("valid_to"),
            F.isnull("following").alias("is_current"),
        )
    )
    unchanged = incidents.join(
        _get_updated_incident_ids(updates), "id_bitacora", "left_anti"
    ).select(
        "id_bitacora",
        F.lit(1).alias("spell_no"),
        "status",
        F.col("fec_actualizacion").alias("valid_from"),
        F.lit(True).alias("is_current"),
    )
    return union_all([intervals, unchanged])


def apply_status_changes(incidents: DataFrame, calls: DataFrame) -> DataFrame:
    """Apply only the status of each update, setting `status_time` only when the status changes."""
    updates = _get_applied_status_updates(
        incidents, calls.where(F.col("verb") == UPDATE)
    )
    last_interval = F.max_by(
        F.struct("status", "valid_from"), F.struct("received_at", "call_id")
    )
    change_summary = (
        _get_status_intervals(incidents, updates)
        .rows.where(F.isnotnull("call_id"))
        .groupBy("id_bitacora")
        .agg(last_interval.alias("last"), F.count("*").alias("status_changes"))
    )
    return incidents.join(change_summary, "id_bitacora", "left").select(
        "id_bitacora",
        F.coalesce("last.status", "status").alias("status"),
        F.coalesce("last.valid_from", "fec_actualizacion").alias("status_time"),
        null_to_zero("status_changes").alias("status_changes"),
    )


def _get_applied_status_updates(incidents: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the resulting status of each distinct applied call."""
    status = F.when(F.col("verb") == DELETE, INCIDENTS.deleted_status).otherwise(
        F.col("record.status")
    )
    valid_changes = (
        changes_from_calls(calls, INCIDENTS)
        .where(F.isnull("reason"))
        .withColumn("status", status)
        .drop("record", "body", "target_id")
        .distinct()
    )
    return materialize(
        with_outcomes(materialize(valid_changes), {INCIDENTS.entity: incidents})
        .where(F.col("outcome") == APPLIED)
        .select(
            F.col("record_key").alias("id_bitacora"), "received_at", "call_id", "status"
        )
    )


def _get_status_intervals(incidents: DataFrame, updates: DataFrame) -> OrderedGroups:
    """Return the first event of each status interval, for incidents that have updates."""
    # Stored rows have null `received_at` and `call_id`, so they sort first.
    stored = incidents.join(
        _get_updated_incident_ids(updates), "id_bitacora", "left_semi"
    ).select("id_bitacora", "status", F.col("fec_actualizacion").alias("valid_from"))
    events = union_all([updates.withColumn("valid_from", F.col("received_at")), stored])
    return (
        OrderedGroups.of(events, ["id_bitacora"], ["received_at", "call_id"])
        .with_previous("before", "status")
        .where(~F.col("before").eqNullSafe(F.struct("status")))
    )


def _get_updated_incident_ids(updates: DataFrame) -> DataFrame:
    return updates.select("id_bitacora").distinct()
