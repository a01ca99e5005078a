"""Cross-document substring deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text. In every window of `max_chunk_words`
word starts, the one with the minimum hash is a chunk boundary. Boundaries therefore depend only on
local content: an insertion shifts later chunks without changing them, and words are never split.
Chunks are deduplicated by digest across the corpus, and long runs of chunks that also occur in a
document with a smaller id are removed. Only digests and ids are shuffled to find the duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm import arrays, runtime
from tallybook.llm.texts import (
    BLOCK_BYTES,
    WHITE_SPACE_SPLIT_TABLE,
    SPACE,
    TextBlock,
    span_hashes,
)

GEAR_BITS = 16
GEAR_TABLE = (
    arrays.random_odd_constants(256, seed=4) >> np.uint64(64 - GEAR_BITS)
).astype(np.uint16)
# UTF-8 lead bytes of kana and ideographs. These scripts use no spaces, so each character is a word.
UNSPACED_SCRIPT_LEAD_BYTES = range(0xE3, 0xEA)
DEDUPLICATED_TEXT_SCHEMA = (
    "text string, removed_spans array<struct<start: long, end: long>>"
)


def gear_hashes(block: TextBlock) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` at each byte, starting from 0 for each text.

    A byte is shifted out after `GEAR_BITS` steps, so a few window-doubling passes give every hash.
    """
    pad_positions = np.repeat(block.offsets[:-1], GEAR_BITS)
    hashes = np.insert(GEAR_TABLE.take(block.data), pad_positions, 0)
    window = 1
    while window < GEAR_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return np.delete(hashes, pad_positions + np.arange(len(pad_positions)))


@dataclass(frozen=True)
class Chunks:
    """A block's chunks in order, with their word indices and byte offsets within the block."""

    owners: np.ndarray
    first_words: np.ndarray
    end_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size limits and the minimum length of a duplicate passage to remove.

    A chunk shorter than `min_chunk_words` is extended into its neighbour to avoid chance matches.
    Detection of a duplicate passage can miss up to `max_chunk_words` words at either end, plus the
    words in its first `GEAR_BITS` bytes. With the defaults, every duplicate passage of over 50
    words therefore contains a detected run of `min_passage_words`, which is removed.
    """

    min_chunk_words: int = 7
    max_chunk_words: int = 10
    min_passage_words: int = 24

    def __post_init__(self) -> None:
        if (
            not 0
            < self.min_chunk_words
            <= self.max_chunk_words
            <= self.min_passage_words
        ):
            raise ValueError(
                "Needs 0 < min_chunk_words <= max_chunk_words <= min_passage_words"
            )

    def chunks(self, block: TextBlock) -> Chunks:
        """Split texts into chunks, skipping texts shorter than `min_passage_words`."""
        in_word = np.pad(block.translated(WHITE_SPACE_SPLIT_TABLE) != SPACE, 1)
        is_break = block.edges()
        is_break[:-1] |= (block.data >= UNSPACED_SCRIPT_LEAD_BYTES.start) & (
            block.data < UNSPACED_SCRIPT_LEAD_BYTES.stop
        )
        word_starts = np.flatnonzero(in_word[1:] & (is_break | ~in_word[:-1]))
        word_ends = np.flatnonzero(in_word[:-1] & (is_break | ~in_word[1:]))
        offsets = np.searchsorted(word_starts, block.offsets)
        word_text_ids = arrays.offsets_to_segment_ids(offsets)

        is_boundary = self._lowest_of_windows(
            gear_hashes(block)[word_starts], word_text_ids
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        in_long_text = (
            np.diff(offsets)[word_text_ids[boundaries[:-1]]] >= self.min_passage_words
        )
        first_words = boundaries[:-1][in_long_text]
        end_words = boundaries[1:][in_long_text]
        text_ids = word_text_ids[first_words]
        end_words = np.minimum(
            np.maximum(end_words, first_words + self.min_chunk_words),
            offsets[text_ids + 1],
        )
        first_words = np.minimum(first_words, end_words - self.min_chunk_words)

        start_bytes = word_starts[first_words]
        end_bytes = word_ends[end_words - 1]
        digests = span_hashes(block.data, start_bytes, end_bytes).view(np.int64)
        return Chunks(text_ids, first_words, end_words, start_bytes, end_bytes, digests)

    def _lowest_of_windows(
        self, hashes: np.ndarray, word_text_ids: np.ndarray
    ) -> np.ndarray:
        n_windows = max(0, len(hashes) - self.max_chunk_words + 1)
        indexed_hashes = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
        window_mins = indexed_hashes[:n_windows].copy()
        for step in range(1, self.max_chunk_words):
            np.minimum(
                window_mins, indexed_hashes[step : step + n_windows], out=window_mins
            )
        in_same_text = (
            word_text_ids[:n_windows] == word_text_ids[len(hashes) - n_windows :]
        )
        is_minimizer = np.zeros(len(hashes) + 1, bool)
        is_minimizer[window_mins[in_same_text] & 0xFFFFFFFF] = True
        return is_minimizer

    def digests(self, block: TextBlock) -> pa.Array:
        """Return the list of chunk digests for each text."""
        chunks = self.chunks(block)
        chunk_offsets = np.searchsorted(chunks.owners, range(len(block) + 1))
        return arrays.to_list_array(chunks.digests, chunk_offsets)

    def rewrite(self, block: TextBlock, duplicate_digests: pa.ListArray) -> pa.Array:
        """Remove from each text the long runs of chunks listed for it in `duplicate_digests`."""
        chunks, (digests, offsets) = self.chunks(block), arrays.from_list_array(
            duplicate_digests
        )
        salts = arrays.random_odd_constants(len(block), seed=5).view(np.int64)
        salted_digests = digests ^ salts[arrays.offsets_to_segment_ids(offsets)]
        duplicates = np.flatnonzero(
            np.isin(chunks.digests ^ salts[chunks.owners], salted_digests)
        )

        is_run_boundary = np.ones(len(duplicates) + 1, bool)
        is_run_boundary[1:-1] = (
            chunks.first_words[duplicates[1:]] > chunks.end_words[duplicates[:-1]]
        )
        is_run_boundary[1:-1] |= (
            chunks.owners[duplicates[1:]] != chunks.owners[duplicates[:-1]]
        )
        first_chunks = duplicates[is_run_boundary[:-1]]
        last_chunks = duplicates[is_run_boundary[1:]]
        is_long_run = (
            chunks.end_words[last_chunks] - chunks.first_words[first_chunks]
            >= self.min_passage_words
        )
        text_ids = chunks.owners[first_chunks[is_long_run]]
        starts = chunks.starts[first_chunks[is_long_run]]
        ends = chunks.ends[last_chunks[is_long_run]]

        span_offsets = np.searchsorted(text_ids, range(len(block) + 1))
        deduplicated = TextBlock(
            np.delete(block.data, arrays.concat_ranges(starts, ends - starts)),
            block.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
        )
        text_starts = block.offsets[text_ids]
        spans = arrays.to_struct_array(
            start=starts - text_starts, end=ends - text_starts
        )
        return arrays.to_struct_array(
            text=deduplicated.to_strings(),
            removed_spans=arrays.to_list_array(spans, span_offsets),
        )


def remove_repeated_passages(
    documents: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove from each text the passages that also occur in a document with a smaller integer id.

    Adds `removed_spans`, as `(start, end)` byte offsets into the original text, and
    `n_removed_bytes`. Every row is kept, even if its text becomes empty, and bytes outside the
    spans are unchanged whatever the text length. Null stays null. Passages repeated only within one
    id, including across duplicate rows, are not removed. Rows with a null id sort last and never
    cause removals from other rows.
    """
    key = runtime.row_key(id_col, text_col)
    digests = F.array_distinct(
        runtime.apply_text_udf(text_col, config.digests, "array<long>")
    )
    digests_df = runtime.stored(
        documents.select(key.alias("key"), digests.alias("digests"))
    )
    chunks_df = digests_df.select("key.*", F.explode("digests").alias("digest"))
    first_occurrences_df = (
        chunks_df.groupBy("digest")
        .agg(F.min("id").alias("owner"), F.count("*").alias("holders"))
        .where("holders > 1 AND owner IS NOT NULL")
    )
    duplicates_df = runtime.stored(
        runtime.skew_join_aggregate(chunks_df, first_occurrences_df, "digest")
        .where("id IS NULL OR id > owner")
        .groupBy(F.struct("id", "variant").alias("key"))
        .agg(F.collect_set("digest").alias("value"))
    )

    def rewrite_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, digest_lists in batches:
            for block in TextBlock.of(texts).split(BLOCK_BYTES):
                yield config.rewrite(block, digest_lists[: len(block)])
                digest_lists = digest_lists[len(block) :]

    temp_col = runtime.unique_column_name(documents, "repeats")
    rewritten = F.arrow_udf(rewrite_batches, DEDUPLICATED_TEXT_SCHEMA)(
        runtime.to_valid_text(text_col), temp_col
    )
    spans = F.col(temp_col)["removed_spans"]
    n_removed_bytes = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    text = F.when(F.isnotnull(text_col), F.col(temp_col)["text"])
    return (
        runtime.with_lookup(documents, key, duplicates_df, temp_col)
        .withColumn(temp_col, rewritten)
        .withColumns(
            {text_col: text, "removed_spans": spans, "n_removed_bytes": n_removed_bytes}
        )
        .drop(temp_col)
    )
