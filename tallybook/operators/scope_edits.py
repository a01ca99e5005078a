"""Apply edits that add user responsibilities or remove them by position.

A position refers to the list after all earlier edits, so each user's edits must be processed in
order. This is the only sequential step: it streams over the edits and assigns each a stable slot in
logarithmic time. The lists are then rebuilt by joining on those slots.
"""

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.documents import as_integer, as_text
from tallybook.functions.numbers import null_to_zero
from tallybook.functions.text import null_to_empty
from tallybook.operators import list_slots
from tallybook.operators.changes import NOT_FOUND
from tallybook.operators.documents import MALFORMED, MISSING_FIELD, with_parsed_document
from tallybook.operators.joins import salted_lookup_join
from tallybook.scratch import materialize

# Serialize this small module with the tasks so executors don't need the library installed.
cloudpickle.register_pickle_by_value(list_slots)

ENTITY = "scope"
ADD, REMOVE = "add", "remove"
UNKNOWN_VERB = "unknown_verb"
BAD_POSITION = "bad_position"

USER_ID_COL = "id_usuario"
RESPONSIBILITIES_COL = "responsabilidades"
SCOPE_COLUMNS = ("linea_negocio", "ramo", "subramo", "cve_producto")


@dataclass(frozen=True)
class ScopeEditResult:
    """The `edited` users with an `edits_applied` count, and the `ignored` calls with a `reason`."""

    edited: DataFrame
    ignored: DataFrame


def edit_scopes(users: DataFrame, calls: DataFrame) -> ScopeEditResult:
    """Deduplicate the scope calls and apply them in order of `received_at`, then `call_id`."""
    edits = _parse_edits(users, calls)
    sorted_edits = (
        edits.where(F.isnull("reason"))
        .select(
            F.col(USER_ID_COL).alias("owner"),
            "received_at",
            "call_id",
            "duty",
            "pos",
            "held",
        )
        .repartition("owner")
        .sortWithinPartitions("owner", "received_at", "call_id", "duty", "pos")
    )
    edits_with_slots = sorted_edits.mapInArrow(
        list_slots.with_slots, f"{sorted_edits.schema.toDDL()}, slot bigint"
    )
    resolved_edits = materialize(
        edits_with_slots.withColumnRenamed("owner", USER_ID_COL)
    )

    applied_edits = resolved_edits.where(F.isnotnull("slot"))
    affected_users = users.join(
        applied_edits.groupBy(USER_ID_COL).agg(F.count("*").alias("edits_applied")),
        USER_ID_COL,
    )
    updated_lists = (
        affected_users.select(
            USER_ID_COL, F.posexplode(RESPONSIBILITIES_COL).alias("slot", "duty")
        )
        .unionByName(
            applied_edits.where(F.isnull("pos")).select(USER_ID_COL, "slot", "duty")
        )
        .join(
            applied_edits.where(F.isnotnull("pos")).select(USER_ID_COL, "slot"),
            [USER_ID_COL, "slot"],
            "left_anti",
        )
        .groupBy(USER_ID_COL)
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "duty")))["duty"].alias("left")
        )
    )
    edited_users = affected_users.join(updated_lists, USER_ID_COL, "left").withColumn(
        RESPONSIBILITIES_COL, F.coalesce("left", F.array())
    )

    invalid_calls = edits.where(F.isnotnull("reason")).select(
        "call_id", USER_ID_COL, "reason"
    )
    out_of_range_calls = resolved_edits.where(F.isnull("slot")).select(
        "call_id", USER_ID_COL, F.lit(BAD_POSITION)
    )
    return ScopeEditResult(
        edited_users.select(*users.columns, "edits_applied"),
        invalid_calls.union(out_of_range_calls),
    )


def _parse_edits(users: DataFrame, calls: DataFrame) -> DataFrame:
    """Parse each distinct call into a `duty` to add, a `pos` to remove, or a `reason` to ignore it."""
    document = F.col("document")
    is_add = F.col("verb") == ADD
    is_remove = F.col("verb") == REMOVE
    scope_cols = [
        null_to_empty(as_text(document[name])).alias(name) for name in SCOPE_COLUMNS
    ]
    responsibility = F.struct(*scope_cols, F.lit(False).alias("es_principal"))
    position = as_integer(document["pos"])
    reason = (
        F.when(~is_add & ~is_remove, UNKNOWN_VERB)
        .when(document.isNull(), MALFORMED)
        .when(
            is_add
            & (
                (responsibility["linea_negocio"] == "") | (responsibility["ramo"] == "")
            ),
            MISSING_FIELD,
        )
        .when(is_remove & (position.isNull() | (position < 0)), BAD_POSITION)
    )
    edits = with_parsed_document(calls.where(F.col("entity") == ENTITY)).select(
        "call_id",
        "received_at",
        F.col("target_id").alias(USER_ID_COL),
        F.when(is_add, responsibility).alias("duty"),
        F.when(is_remove, position).alias("pos"),
        reason.alias("reason"),
    )
    responsibility_counts = users.select(
        USER_ID_COL, null_to_zero(F.array_size(RESPONSIBILITIES_COL)).alias("held")
    )
    return salted_lookup_join(
        materialize(edits.distinct()), responsibility_counts, [USER_ID_COL]
    ).withColumn("reason", F.coalesce("reason", F.when(F.isnull("held"), NOT_FOUND)))
