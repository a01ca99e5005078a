"""Parse JSON into typed records: leniently for archived documents, strictly for submitted ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.documents import (
    DOCUMENT_TYPE,
    as_text,
    has_type_mismatch,
    is_missing,
)
from tallybook.functions.logic import any_of
from tallybook.operators.projection import with_pushdown_barrier
from tallybook.registers import Register

CREATE = "create"
UPDATE = "update"
DELETE = "delete"

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"


def with_parsed_document(df: DataFrame) -> DataFrame:
    """Parse `body` into `document`, which is null unless `body` is exactly one JSON object."""
    # For duplicate JSON keys the last value wins. Spark exposes this only as a session setting.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. To reject trailing content too, wrap the body in an
    # array whose second element must be a sentinel object keyed by the body's hash.
    sentinel = F.xxhash64("body").cast("string")
    pair = F.col("_pair")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(',{"'), sentinel, F.lit('":0}]'))
    )
    parsed = df.withColumn(
        "_pair", F.try_variant_get(wrapped, "$", f"array<{DOCUMENT_TYPE}>")
    )
    has_sentinel = F.map_contains_key(F.get(pair, 1), sentinel)
    return with_pushdown_barrier(
        parsed, document=F.when(has_sentinel, F.get(pair, 0))
    ).drop("_pair")


def ingest_documents(
    docs: DataFrame, register: Register
) -> tuple[DataFrame, DataFrame]:
    """Split the register's archived documents into typed records and malformed documents.

    Each record's key comes from `doc_key`, overriding any key in the body.
    """
    document = F.col("document")
    parsed = with_parsed_document(docs.where(F.col("entity") == register.entity))
    record = register.archived.read(document, register.schema)
    records = (
        parsed.where(document.isNotNull())
        .select(record.withField(register.key, F.col("doc_key")).alias("record"))
        .select("record.*")
    )
    malformed = parsed.where(document.isNull()).select(
        *docs.columns, F.lit(MALFORMED).alias("reason")
    )
    return records, malformed


def validate_calls(
    calls: DataFrame, registers: Sequence[Register], verbs: Sequence[str]
) -> DataFrame:
    """Filter calls to `registers` and `verbs`, adding a parsed `document` and rejection `reason`.

    The reason is null for valid records and for deletes, which have no payload.
    """
    entity, verb = F.col("entity"), F.col("verb")
    filtered = calls.where(
        entity.isin([r.entity for r in registers]) & verb.isin(*verbs)
    )
    reason = F.coalesce(
        *[F.when(entity == r.entity, _rejection_reason(r)) for r in registers]
    )
    return with_pushdown_barrier(
        with_parsed_document(filtered), reason=F.when(verb != DELETE, reason)
    )


def _rejection_reason(register: Register) -> Column:
    document = F.col("document")
    required = [document[name] for name in register.required]
    writable = [
        field for field in register.schema if field.name not in register.read_only
    ]
    return (
        F.when(document.isNull(), MALFORMED)
        .when(
            any_of(map(is_missing, required)) | (as_text(required[0]) == ""),
            MISSING_FIELD,
        )
        .when(has_type_mismatch(document, writable, register.never_null), WRONG_TYPE)
    )
