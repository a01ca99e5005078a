"""Rebasing of streamed calls when other jobs write to the same register.

For each key, the stream stores the record as it last left it. If the register holds a different
record, another job has written since. That record becomes the key's new *base*, and the calls the
stream had already processed are treated as included in it (`absorbed`), so they are not reapplied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallybook.operators.changes import NOT_FOUND, compute_changed_records
from tallybook.operators.documents import DELETE, UPDATE
from tallybook.registers import Register
from tallybook.schemas import BIGINT, TEXT, TIMESTAMP, record

CALL_ORDER_SCHEMA = record(received_at=TIMESTAMP, call_id=BIGINT)


def schema(register: Register) -> StructType:
    """Return the per-key state schema: the base, plus snapshots `before` and `after` a `batch`."""
    snapshot_schema = record(record=register.schema, turns=ArrayType(CALL_ORDER_SCHEMA))
    return record(
        record_key=TEXT,
        base=register.schema,
        absorbed=CALL_ORDER_SCHEMA,
        batch=TEXT,
        before=snapshot_schema,
        after=snapshot_schema,
    )


def attach_base_records(
    changes_df: DataFrame,
    current_df: DataFrame,
    bases_df: DataFrame,
    register: Register,
    batch_id: str,
) -> DataFrame:
    """Add the `base` for each key in `changes_df`, and null out changes the base already includes."""
    # A batch that failed after saving its bases has not been written to the register.
    snapshot = F.when(F.col("batch") == batch_id, F.col("before")).otherwise(
        F.col("after")
    )
    is_externally_modified = ~F.col("record").eqNullSafe(snapshot["record"])
    call_orders = {"updated": F.col("updated.turn"), "deleted": F.col("deleted")}
    if register.create_overwrites:
        call_orders["created"] = F.col("created.turn")

    def replace_if_modified(name: str, value: Column) -> Column:
        return F.when(is_externally_modified, value).otherwise(F.col(name)).alias(name)

    def null_if_applied(name: str) -> Column:
        return F.when(
            F.isnull("absorbed") | (call_orders[name] > F.col("absorbed")), F.col(name)
        )

    changed_keys_df = changes_df.select("record_key")
    records_df, bases_df = (
        df.join(changed_keys_df, "record_key", "left_semi")
        for df in (_to_keyed_records(current_df, register), bases_df)
    )
    return (
        changes_df.join(records_df, "record_key", "left")
        .join(bases_df, "record_key", "left")
        .select(
            *changes_df.columns,
            replace_if_modified("base", F.col("record")),
            replace_if_modified("absorbed", F.array_max(snapshot["turns"])),
            F.struct("record", snapshot["turns"].alias("turns")).alias("before"),
            F.array_compact(F.array(*call_orders.values())).alias("turns"),
        )
        .withColumns({name: null_if_applied(name) for name in call_orders})
    )


def derive_records(rebased_df: DataFrame, register: Register) -> DataFrame:
    """Apply the changes from `attach_base_records` to their bases and return the changed records."""
    base_records_df = rebased_df.where(F.isnotnull("base")).select("base.*")
    changes_df = rebased_df.select("record_key", "created", "updated", "deleted")
    return compute_changed_records(base_records_df, changes_df, register)


def find_unmatched_calls(rebased_df: DataFrame) -> DataFrame:
    """Return each key's latest update and delete if the key did not exist at the time of the call.

    Calls already seen in an earlier batch are not reported again.
    """
    call_order_by_verb = F.create_map(
        F.lit(UPDATE), "updated.turn", F.lit(DELETE), "deleted"
    )
    call_order = F.col("turn")
    is_matched_or_seen = (F.col("created.turn") < call_order) | F.array_contains(
        "before.turns", call_order
    )
    return (
        rebased_df.where(F.isnull("base"))
        .select("*", F.explode(call_order_by_verb).alias("verb", "turn"))
        .where(call_order.isNotNull() & ~is_matched_or_seen.eqNullSafe(True))
        .withColumn("record", F.when(F.col("verb") == UPDATE, F.col("updated.record")))
        .select(
            "turn.*", "verb", "record_key", "record", F.lit(NOT_FOUND).alias("reason")
        )
    )


def build_next_bases(
    rebased_df: DataFrame,
    changed_records_df: DataFrame,
    register: Register,
    batch_id: str,
) -> DataFrame:
    """Build the state rows (see `schema`) to save before `changed_records_df` is written."""
    after_snapshot = F.struct(
        F.coalesce("record", "before.record").alias("record"), "turns"
    )
    return rebased_df.join(
        _to_keyed_records(changed_records_df, register), "record_key", "left"
    ).withColumns({"batch": F.lit(batch_id), "after": after_snapshot})


def _to_keyed_records(records_df: DataFrame, register: Register) -> DataFrame:
    record_struct = F.struct(*register.schema.names)
    return records_df.select(
        F.col(register.key).alias("record_key"), record_struct.alias("record")
    )
