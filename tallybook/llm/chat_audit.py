"""Digests of decoded training conversations, for reconciliation against the source data."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallybook.llm import runtime

COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss_text"}
ROW_BATCH_SIZE = 512


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests and counts from `format_conversations(..., read_back=True)`.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256` hashes
    the text selected by the loss mask. The counts are `n_turns`, `loss_chars`, `formatted_chars` and
    `n_tokens`. Single-part conversations are hashed before the shuffle. SHA-256 is sequential, so
    multi-part ones are hashed incrementally in part order, without holding all parts in memory.
    """
    lines = F.transform("turns", lambda turn: F.array(turn["role"], turn["text"]))
    transcript = F.concat(F.array_join(F.flatten(lines), "\n"), F.lit("\n"))
    is_single_part = F.col("n_parts") == 1
    parts_df = formatted_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.when(is_single_part, F.sha2(transcript, 256)).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.when(is_single_part, F.sha2("loss_text", 256)).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        "part",
        F.when(~is_single_part, transcript).alias("transcript"),
        F.when(~is_single_part, F.col("loss_text")).alias("loss_text"),
    )
    schema = parts_df.drop("part", *DIGEST_SOURCE_COLUMNS.values()).schema
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged_rows = (
            _merge_parts(rows)
            for _, rows in groupby(_iter_rows(batches), itemgetter("conv_id"))
        )
        for chunk in batched(merged_rows, ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return runtime.map_batches(sorted_df, aggregate_partition, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROW_BATCH_SIZE):
            yield from batch.slice(start, ROW_BATCH_SIZE).to_pylist()


def _merge_parts(parts: Iterable[dict]) -> dict:
    counts = dict.fromkeys(COUNT_COLUMNS, 0)
    digests = {name: sha256() for name in DIGEST_SOURCE_COLUMNS}
    for part in parts:
        for name in COUNT_COLUMNS:
            counts[name] += part[name]
        for name, source_col in DIGEST_SOURCE_COLUMNS.items():
            digests[name].update((part[source_col] or "").encode())
    return (
        part
        | counts
        | {
            name: part[name] or digests[name].hexdigest()
            for name in DIGEST_SOURCE_COLUMNS
        }
    )
