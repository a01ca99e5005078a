"""Apply creates, full updates and soft deletes to a register.

Changes are ordered by `received_at`, then `call_id`, but are never replayed sequentially. A write
replaces the whole record and a delete keeps the key, so a record's final state depends on only
three changes: the effective create, the last update and the last delete. These are min/max
aggregates, which support partial aggregation and are unaffected by duplicates or arrival order.

A changes DataFrame has the columns `call_id`, `received_at`, `entity`, `verb`, `record_key`,
`reason` (null unless the change is invalid) and `record` (null for a delete).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.documents import as_text, is_non_nullable
from tallybook.functions.logic import any_of
from tallybook.functions.states import status_from_flag
from tallybook.functions.text import is_filled
from tallybook.functions.times import timestamp_ntz_literal
from tallybook.operators.documents import (
    CREATE,
    DELETE,
    MISSING_FIELD,
    UPDATE,
    WRONG_TYPE,
    validate_calls,
)
from tallybook.operators.joins import salted_lookup_join, union_all
from tallybook.registers import EDITABLE_REGISTERS, Register

CHANGE_OPERATIONS = (CREATE, UPDATE, DELETE)

APPLIED = "applied"
INVALID = "invalid"
EXISTS = "exists"
NOT_FOUND = "not_found"


def with_record_keys(calls: DataFrame, registers: Sequence[Register]) -> DataFrame:
    """Validate calls and add `record_key` to valid ones: a create's body key, else `target_id`."""
    entity = F.col("entity")
    document = F.col("document")
    body_key = F.coalesce(
        *[F.when(entity == r.entity, as_text(document[r.key])) for r in registers]
    )
    key = F.when(F.col("verb") == CREATE, body_key).otherwise(F.col("target_id"))
    return validate_calls(calls, registers, CHANGE_OPERATIONS).withColumn(
        "record_key", F.when(F.isnull("reason"), key)
    )


def changes_from_calls(calls: DataFrame, register: Register) -> DataFrame:
    """Convert one register's calls to changes, applying the model's defaults to each `record`."""
    document, verb = F.col("document"), F.col("verb")
    record = register.submitted.read(document, register.schema)
    if register.opened_at:
        needs_default = (verb == CREATE) & ~is_filled(
            as_text(document[register.opened_at])
        )
        opened_at = F.when(needs_default, F.col("received_at")).otherwise(
            record[register.opened_at]
        )
        record = record.withField(register.opened_at, opened_at)
    return (
        with_record_keys(calls, [register])
        .withColumn("record", F.when(F.isnull("reason") & (verb != DELETE), record))
        .drop("document")
    )


def compact_changes(changes: DataFrame, register: Register) -> DataFrame:
    """Reduce each `record_key` to the three changes that determine its final state.

    Supports streaming DataFrames.
    """

    def change_for_verb(verb: str) -> Column:
        return F.when(
            F.col("verb") == verb, F.struct(_change_order_key().alias("turn"), "record")
        )

    create_agg = F.max if register.create_overwrites else F.min
    return (
        changes.where(F.isnotnull("record_key"))
        .groupBy("record_key")
        .agg(
            create_agg(change_for_verb(CREATE)).alias("created"),
            F.max(change_for_verb(UPDATE)).alias("updated"),
            F.max(F.when(F.col("verb") == DELETE, _change_order_key())).alias(
                "deleted"
            ),
        )
    )


def compute_changed_records(
    current: DataFrame, compacted: DataFrame, register: Register
) -> DataFrame:
    """Return the new state of each record affected by the compacted changes."""
    matched = current.join(
        compacted.select(F.col("record_key").alias(register.key)),
        register.key,
        "left_semi",
    )
    stored_records = matched.select(
        F.col(register.key).alias("record_key"),
        F.struct(*register.schema.names).alias("stored"),
    )
    stored, updated, deleted, write = map(
        F.col, ("stored", "updated", "deleted", "write")
    )
    # A create for an existing key is rejected unless `create_overwrites` is set.
    created = F.when(
        stored.isNull() | F.lit(register.create_overwrites), F.col("created")
    )

    def applies_after(order_key: Column, prior_write: Column) -> Column:
        """Check that a change follows `prior_write` or, if that is null, has a stored record."""
        return F.coalesce(
            order_key > prior_write["turn"], order_key.isNotNull() & stored.isNotNull()
        )

    after_write = F.when(write.isNull(), stored).otherwise(
        _apply_write(write, stored, register)
    )
    after_delete = F.when(
        F.col("is_deleted"), _apply_soft_delete(F.col("record"), deleted, register)
    )
    return (
        compacted.join(stored_records, "record_key", "left")
        .withColumn("is_update", applies_after(updated["turn"], created))
        .withColumn("write", F.when(F.col("is_update"), updated).otherwise(created))
        .withColumn("is_deleted", applies_after(deleted, write))
        .where(write.isNotNull() | F.col("is_deleted"))
        .withColumn("record", after_write)
        .withColumn("record", after_delete.otherwise(F.col("record")))
        .select("record.*")
    )


def with_outcomes(
    changes: DataFrame,
    current: Mapping[str, DataFrame],
    registers: Mapping[str, Register] = EDITABLE_REGISTERS,
) -> DataFrame:
    """Add each change's `outcome`, given the `current` records of each entity.

    The outcome is 'invalid', 'exists' for a rejected create, 'not_found' for an update or delete
    of a key that does not exist yet, or 'applied'.
    """
    entity = F.col("entity")
    is_create = F.col("verb") == CREATE
    stored_keys = [
        records.select(
            F.lit(name).alias("entity"),
            F.col(registers[name].key).alias("record_key"),
            F.lit(True).alias("is_stored"),
        )
        for name, records in current.items()
    ]
    creates = changes.where(is_create & F.isnotnull("record_key")).select(
        "entity", "record_key", _change_order_key().alias("first_create")
    )
    key_lookup = (
        union_all([creates, *stored_keys])
        .groupBy("entity", "record_key")
        .agg(
            F.max("is_stored").alias("is_stored"),
            F.min("first_create").alias("first_create"),
        )
    )
    exists = F.coalesce(
        "is_stored", F.col("first_create") < _change_order_key(), F.lit(False)
    )
    overwrites = entity.isin(
        [name for name in current if registers[name].create_overwrites]
    )
    outcome = (
        F.when(F.isnotnull("reason"), INVALID)
        .when(is_create & exists & ~overwrites, EXISTS)
        .when(~is_create & ~exists, NOT_FOUND)
        .otherwise(APPLIED)
    )
    return salted_lookup_join(changes, key_lookup, ["entity", "record_key"]).select(
        *changes.columns, outcome.alias("outcome")
    )


def get_rejected_changes(
    changes: DataFrame, current: DataFrame, register: Register
) -> DataFrame:
    """Return the distinct rejected changes, each with the most specific `reason` available."""
    outcomes = with_outcomes(
        changes, {register.entity: current}, {register.entity: register}
    )
    return (
        outcomes.where(F.col("outcome") != APPLIED)
        .withColumn("reason", F.coalesce("reason", "outcome"))
        .drop("outcome")
        .distinct()
    )


@dataclass(frozen=True)
class BulkEdit:
    """A batch of `changes` to the `current` records of a register."""

    register: Register
    current: DataFrame
    changes: DataFrame

    @property
    def changed(self) -> DataFrame:
        """The new state of the records that the batch inserts or modifies."""
        compacted = compact_changes(self.changes, self.register)
        return compute_changed_records(self.current, compacted, self.register)

    @property
    def state(self) -> DataFrame:
        """The full register after the batch is applied."""
        changed = self.changed
        return changed.unionByName(
            self.current.join(changed, self.register.key, "left_anti")
        )

    @property
    def refused(self) -> DataFrame:
        """The rejected changes, each with its `reason`."""
        return get_rejected_changes(self.changes, self.current, self.register)


def insert_if_absent(
    current: DataFrame, source: DataFrame, register: Register, as_of: datetime
) -> BulkEdit:
    """Insert valid typed records with new keys. For duplicate keys, the lowest `seq` wins."""
    register = replace(register, create_overwrites=False)
    return BulkEdit(
        register, current, _rows_to_changes(source, CREATE, register, as_of)
    )


def upsert_by_key(
    current: DataFrame, source: DataFrame, register: Register, as_of: datetime
) -> BulkEdit:
    """Insert or fully replace typed records. For duplicate source keys, the highest `seq` wins."""
    register = replace(register, create_overwrites=True)
    return BulkEdit(
        register, current, _rows_to_changes(source, CREATE, register, as_of)
    )


def update_by_key(
    current: DataFrame,
    source: DataFrame,
    register: Register,
    as_of: datetime,
    columns: Sequence[str] | None = None,
) -> BulkEdit:
    """Update existing records, or only the given `columns`. The highest `seq` per key wins."""
    if columns is not None:
        preserved_columns = tuple(
            name for name in register.schema.names if name not in columns
        )
        register = replace(register, read_only=preserved_columns)
    return BulkEdit(
        register, current, _rows_to_changes(source, UPDATE, register, as_of)
    )


def soft_delete(
    current: DataFrame, keys: DataFrame, register: Register, as_of: datetime
) -> BulkEdit:
    """Mark the records whose key is in `keys` as inactive without removing them."""
    return BulkEdit(register, current, _rows_to_changes(keys, DELETE, register, as_of))


def _rows_to_changes(
    df: DataFrame, verb: str, register: Register, as_of: datetime
) -> DataFrame:
    """Convert typed rows to changes, filling missing optional columns with their defaults."""
    now = timestamp_ntz_literal(as_of)
    key = F.col(register.key)
    values = {}
    for field in register.schema:
        default = F.lit(register.submitted.default_for(field))
        fallback = F.lit(None) if field.name in register.required else default
        value = F.col(field.name) if field.name in df.columns else fallback
        values[field.name] = value.cast(field.dataType)
    if register.opened_at and verb == CREATE:
        values[register.opened_at] = F.coalesce(values[register.opened_at], now)
    reason = F.when(~is_filled(key), MISSING_FIELD)
    if verb != DELETE:
        reason = reason.otherwise(_typed_rejection_reason(values, register))
    return df.select(
        (F.col("seq") if "seq" in df.columns else F.lit(0))
        .cast("bigint")
        .alias("call_id"),
        now.alias("received_at"),
        F.lit(register.entity).alias("entity"),
        F.lit(verb).alias("verb"),
        F.when(reason.isNull(), key).alias("record_key"),
        reason.alias("reason"),
        _to_struct(values).alias("record"),
    )


def _typed_rejection_reason(values: Mapping[str, Column], register: Register) -> Column:
    """Return the rejection reason for a typed row, or null if it is valid.

    As in submitted documents, required, boolean, array and `never_null` fields must not be null.
    """
    writable = [
        field for field in register.schema if field.name not in register.read_only
    ]
    required = [field.name for field in writable if field.name in register.required]
    non_nullable = [
        field.name for field in writable if is_non_nullable(field, register.never_null)
    ]
    return F.when(
        any_of(values[name].isNull() for name in required), MISSING_FIELD
    ).when(any_of(values[name].isNull() for name in non_nullable), WRONG_TYPE)


def _to_struct(values: Mapping[str, Column]) -> Column:
    return F.struct(*[value.alias(name) for name, value in values.items()])


def _change_order_key() -> Column:
    return F.struct("received_at", "call_id")


def _apply_write(write: Column, stored: Column, register: Register) -> Column:
    values = {name: write["record"][name] for name in register.schema.names}
    values |= {name: stored[name] for name in register.read_only}
    values |= {
        register.key: F.col("record_key"),
        register.stamp: write["turn"]["received_at"],
    }
    if register.status_follows_flag:
        values["activo"] = ~F.col("is_update") | values["activo"]
        values["status"] = status_from_flag(values["activo"])
    return _to_struct(values)


def _apply_soft_delete(record: Column, deleted: Column, register: Register) -> Column:
    record = record.withField("activo", F.lit(False))
    record = record.withField(register.stamp, deleted["received_at"])
    if register.deleted_status:
        record = record.withField("status", F.lit(register.deleted_status))
    return record
