"""Jobs that load and maintain the incident, request, rule, user and comment registers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallybook import schemas
from tallybook.functions.numbers import null_to_zero
from tallybook.operators import comments, history
from tallybook.operators.changes import (
    BulkEdit,
    changes_from_calls,
    get_rejected_changes,
)
from tallybook.operators.documents import (
    CREATE,
    UPDATE,
    validate_calls,
    ingest_documents,
)
from tallybook.operators.scope_edits import edit_scopes
from tallybook.registers import COMMENTS, EDITABLE_REGISTERS, USERS, Register
from tallybook.scratch import materialize
from tallybook.sources.store import Store
from tallybook.sources.tables import Table

INVALID_CALLS = "invalid_calls"
IGNORED_SCOPE_EDITS = "scope_calls"
STATUS_HISTORY_TABLE = "incident_status_history"

# `call_id` identifies the call that posted the comment; it is null for imported comments.
COMMENT_LOG_SCHEMA = StructType(
    [*schemas.COMMENT.fields, StructField("call_id", schemas.BIGINT)]
)


def calls_quarantine_name(register: Register) -> str:
    """Return the quarantine name for a register's rejected calls."""
    return f"{register.entity}_calls"


def edits_quarantine_name(register: Register) -> str:
    """Return the quarantine name for a register's rejected bulk edit rows."""
    return f"{register.entity}_edits"


def documents_quarantine_name(register: Register) -> str:
    """Return the quarantine name for a register's malformed documents."""
    return f"{register.entity}_documents"


def import_register(store: Store, register: Register, records: DataFrame) -> None:
    """Initialize a register from existing typed records. No-op if its table already exists."""
    table = store.register(register)
    if not table.exists():
        table.overwrite(records)


def load_documents(
    store: Store, register: Register, docs: DataFrame, batch_id: str
) -> DataFrame:
    """Upsert archived JSON documents into a register and return the updated register."""
    records, malformed_df = ingest_documents(docs, register)
    store.quarantine(documents_quarantine_name(register), malformed_df, batch_id)
    table = store.register(register)
    table.upsert(records)
    return table.read()


def quarantine_invalid_calls(
    store: Store, calls: DataFrame, batch_id: str
) -> DataFrame:
    """Validate each distinct submitted record against its model and quarantine the invalid ones."""
    validated_df = validate_calls(
        calls, [*EDITABLE_REGISTERS.values(), COMMENTS], [CREATE, UPDATE]
    )
    is_valid = F.isnull("reason")
    # Only rejected calls need their body downstream, so null out the rest before the shuffle.
    results_df = materialize(
        validated_df.drop("document")
        .withColumn("body", F.when(~is_valid, F.col("body")))
        .distinct()
    )
    store.quarantine(INVALID_CALLS, results_df.where(~is_valid), batch_id)
    return results_df.select(
        "call_id", "entity", "verb", is_valid.alias("valid"), "reason"
    )


def apply_calls(
    store: Store, register: Register, calls: DataFrame, batch_id: str
) -> DataFrame:
    """Apply a batch of creates, updates and deletes and return the updated register.

    Only changed records are written. They are committed together with `batch_id`, so the batch is
    applied exactly once, even when rerun after a partial or completed attempt.
    """
    table = store.register(register)
    if not table.has_batch(batch_id):
        current_df = table.read()
        changes = materialize(changes_from_calls(calls, register))
        rejected_df = get_rejected_changes(changes.drop("record"), current_df, register)
        store.quarantine(calls_quarantine_name(register), rejected_df, batch_id)
        table.upsert(BulkEdit(register, current_df, changes).changed, batch_id)
    return table.read()


def apply_bulk_edit(
    store: Store,
    register: Register,
    build_edit: Callable[[DataFrame], BulkEdit],
    batch_id: str,
) -> DataFrame:
    """Commit the edit that `build_edit` derives from the current records, exactly once per batch.

    Rejected rows are quarantined with a reason. Returns the updated register.
    """
    table = store.register(register)
    if not table.has_batch(batch_id):
        edit = build_edit(table.read())
        edit = BulkEdit(edit.register, edit.current, materialize(edit.changes))
        store.quarantine(edits_quarantine_name(register), edit.refused, batch_id)
        table.upsert(edit.changed, batch_id)
    return table.read()


def apply_scope_edits(store: Store, calls: DataFrame, batch_id: str) -> DataFrame:
    """Apply a batch of edits to the users' scopes of responsibility, exactly once.

    No-op edits are quarantined with a reason. Returns all users after the update, with the number
    of edits this invocation applied to each in `edits_applied`.
    """
    # Add a suffix because `apply_calls` may commit other calls from this batch under the plain ID.
    table = store.register(USERS)
    scope_batch_id = f"{batch_id}/scopes"
    if table.has_batch(scope_batch_id):
        return table.read().withColumn("edits_applied", F.lit(0).cast("bigint"))
    edits = edit_scopes(table.read(), calls)
    store.quarantine(IGNORED_SCOPE_EDITS, edits.ignored, batch_id)
    table.upsert(edits.edited, scope_batch_id)
    return (
        table.read()
        .join(edits.edited.select(USERS.key, "edits_applied"), USERS.key, "left")
        .withColumn("edits_applied", null_to_zero("edits_applied"))
    )


def get_comment_log(store: Store) -> Table:
    """Return the store's append-only comments table."""
    return store.table(COMMENTS.table, COMMENT_LOG_SCHEMA)


def import_comments(store: Store, comments_df: DataFrame) -> None:
    """Initialize the comment log from existing comments. No-op if the log already exists."""
    comment_log = get_comment_log(store)
    if not comment_log.exists():
        comment_log.overwrite(
            comments_df.withColumn("call_id", F.lit(None).cast("bigint"))
        )


def append_comments(store: Store, calls: DataFrame, batch_id: str) -> DataFrame:
    """Append comments that are not already in the log and return the updated log."""
    posted_df, rejected_df = comments.parse_comment_calls(calls)
    store.quarantine(calls_quarantine_name(COMMENTS), rejected_df, batch_id)
    comment_log = get_comment_log(store)
    comment_log.append(posted_df.join(comment_log.read(), COMMENTS.key, "left_anti"))
    return comment_log.read()


def rebuild_status_history(
    store: Store, incidents: DataFrame, calls: DataFrame
) -> DataFrame:
    """Overwrite the table of incident status intervals and return its contents."""
    table = store.table(STATUS_HISTORY_TABLE)
    table.overwrite(history.build_status_history(incidents, calls))
    return table.read()
