"""Streaming upserts of registers and request activity from calls and comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.jobs.registers import calls_quarantine_name
from tallybook.operators import rebasing
from tallybook.operators.changes import (
    CHANGE_OPERATIONS,
    changes_from_calls,
    compact_changes,
)
from tallybook.operators.comments import request_activity
from tallybook.operators.documents import validate_calls
from tallybook.registers import Register
from tallybook.schemas import BIGINT, TEXT, TIMESTAMP, record
from tallybook.scratch import materialize
from tallybook.sources.store import Store
from tallybook.sources.tables import KeyedTable
from tallybook.streaming.runner import start_stream

ACTIVITY_SCHEMA = record(
    id_pedimento=TEXT,
    comment_count=BIGINT,
    last_comment_id=TEXT,
    last_author=TEXT,
    last_at=TIMESTAMP,
)


def unmatched_quarantine_name(register: Register) -> str:
    """Return the quarantine name `start_register_upsert_stream` uses for calls to unknown keys."""
    return f"{register.entity}_unmatched_calls"


def start_register_upsert_stream(
    store: Store,
    register: Register,
    calls_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a register from a stream of calls that may be late or duplicated.

    State holds the compacted changes for each key, at most three calls. Whenever they change, the
    record is recomputed from its base record: the latest version not written by this stream. With no
    other writers, the result matches processing all calls in one batch, and changes that other jobs
    commit between stream runs are preserved. Updates and deletes with no matching record are
    quarantined, but are still applied if their create arrives late. Run `quarantine_invalid_calls`
    alongside this stream to capture invalid calls.
    """
    table = store.register(register)
    base_table = store.keyed_table(
        f"{register.table}_bases", ["record_key"], rebasing.schema(register)
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Spark commits state only once the batch is consumed, so materialize it even on a replay.
        batch_df = materialize(batch_df)
        if table.has_batch(batch_name):
            return
        current_df = table.read()
        joined_df = materialize(
            rebasing.attach_base_records(
                batch_df, current_df, base_table.read(), register, batch_name
            )
        )
        changed_df = materialize(rebasing.derive_records(joined_df, register))
        store.quarantine(
            unmatched_quarantine_name(register),
            rebasing.find_unmatched_calls(joined_df),
            batch_name,
        )
        base_table.upsert(
            rebasing.build_next_bases(joined_df, changed_df, register, batch_name)
        )
        table.upsert(changed_df, batch_name)

    compacted_df = compact_changes(changes_from_calls(calls_df, register), register)
    return start_stream(
        store, register.table, compacted_df, write_batch, trigger_interval
    )


def quarantine_invalid_calls(
    store: Store,
    register: Register,
    calls_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate and quarantine the invalid calls that `start_register_upsert_stream` skips."""
    quarantine_name = calls_quarantine_name(register)
    invalid_df = (
        validate_calls(calls_df, [register], CHANGE_OPERATIONS)
        .where(F.isnotnull("reason"))
        .drop("document")
    )
    return start_stream(
        store,
        quarantine_name,
        invalid_df.dropDuplicates(["call_id"]),
        lambda df, batch_name: store.quarantine(quarantine_name, df, batch_name),
        trigger_interval,
    )


def get_activity_table(store: Store) -> KeyedTable:
    """Return the table maintained by `start_comment_activity_stream`."""
    return store.keyed_table("request_activity", ["id_pedimento"], ACTIVITY_SCHEMA)


def start_comment_activity_stream(
    store: Store, comments_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each request's comment count and latest comment. State is one row per request."""
    table = get_activity_table(store)
    activity_df = request_activity(comments_df)
    return start_stream(
        store, "activity", activity_df, lambda df, _: table.upsert(df), trigger_interval
    )
