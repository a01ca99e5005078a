"""The append-only log of comments on work requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import fingerprint, is_filled, strip
from tallybook.operators.documents import CREATE, validate_calls
from tallybook.operators.joins import salted_lookup_join
from tallybook.operators.ordering import with_position
from tallybook.registers import COMMENTS

BLANK_TEXT = "blank_text"


def parse_comment_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split calls into valid comments, each with its `call_id`, and rejected calls.

    The timestamp and id are server-assigned; values in the body are ignored. The id is a
    fingerprint of the call, so redelivering or reprocessing a call is idempotent.
    """
    record = COMMENTS.submitted.read(F.col("document"), COMMENTS.schema)
    validated = validate_calls(calls, [COMMENTS], [CREATE]).withColumn(
        "reason", F.coalesce("reason", F.when(strip(record["texto"]) == "", BLANK_TEXT))
    )
    comments = validated.where(F.isnull("reason")).select(
        fingerprint("call_id", "received_at").alias("id_comentario"),
        *[record[name].alias(name) for name in COMMENTS.required],
        F.col("received_at").alias("fec_hora"),
        "call_id",
    )
    rejected = validated.where(F.isnotnull("reason")).drop("document")
    return comments.distinct(), rejected.distinct()


def build_comment_threads(
    comments: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Number each request's comments as `pos`, oldest first, filtering to `requests` if given."""
    filtered = comments.where(is_filled("id_pedimento"))
    if requests is not None:
        filtered = salted_lookup_join(
            filtered,
            requests.select("id_pedimento").distinct(),
            ["id_pedimento"],
            "inner",
        )
    return with_position(
        filtered, ["id_pedimento"], ["fec_hora", "id_comentario"]
    ).select(
        "id_comentario", "id_pedimento", "pos", "id_usuario_emisor", "fec_hora", "texto"
    )


def request_activity(comments: DataFrame) -> DataFrame:
    """Return the comment count and latest comment per request. Supports streaming DataFrames."""
    latest = F.max(F.struct("fec_hora", "id_comentario", "id_usuario_emisor"))
    return (
        comments.where(is_filled("id_pedimento"))
        .groupBy("id_pedimento")
        .agg(
            F.count("*").alias("comment_count"),
            latest["id_comentario"].alias("last_comment_id"),
            latest["id_usuario_emisor"].alias("last_author"),
            latest["fec_hora"].alias("last_at"),
        )
    )
