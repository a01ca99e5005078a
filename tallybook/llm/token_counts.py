"""Exact token counts for documents of any size, using overlap resynchronisation.

Large documents are encoded in overlapping chunks, so memory use scales with chunk size rather than
document size. Tokens near a chunk's edge may differ from those of the full text. Adjacent chunks
are therefore spliced at a stable boundary: a guaranteed split point in both encodings, far enough
from both edges that missing context cannot affect it. If an overlap contains no such boundary, it
is doubled until it does or the document ends.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.llm import arrays, runtime
from tallybook.llm.bpe import ENCODE_BATCH_SIZE, ByteBpe
from tallybook.llm.pretokens import CONTEXT_BYTES, align_to_char_starts
from tallybook.llm.texts import TextBlock


@dataclass(frozen=True)
class _Chunk:
    """A tokenized slice of a document. All offsets are in bytes from the start of the document."""

    start: int
    end: int
    token_ends: np.ndarray
    certain_cuts: np.ndarray

    @classmethod
    def encode(
        cls, tokenizer: ByteBpe, data: np.ndarray, start: int, end: int
    ) -> "_Chunk":
        start = int(align_to_char_starts(data, np.int64(start)))
        end = (
            len(data)
            if end >= len(data)
            else int(align_to_char_starts(data, np.int64(end)))
        )
        block = TextBlock(data[start:end], np.array([0, end - start]))
        split_points = tokenizer.certain_cuts(block)
        token_ids, _ = tokenizer.encode_fragments(TextBlock(block.data, split_points))
        return cls(
            start,
            end,
            start + np.cumsum(tokenizer.tokens.lengths[token_ids]),
            start + split_points,
        )

    def tokens_between(self, start: int, end: int) -> int:
        start_index, end_index = np.searchsorted(self.token_ends, [start, end], "right")
        return int(end_index - start_index)


def count_tokens_in_chunks(
    tokenizer: ByteBpe, data: np.ndarray, chunk_bytes: int, overlap_bytes: int
) -> int:
    """Count the tokens in one UTF-8 text by encoding it in overlapping chunks."""
    # A chunk edge can also split a special token, making up to that token's length unreliable.
    margin = CONTEXT_BYTES + max(map(len, tokenizer.special_ids), default=0)
    total = 0
    counted_offset = 0
    overlap = overlap_bytes
    left = _Chunk.encode(tokenizer, data, 0, chunk_bytes + overlap)
    right_start = chunk_bytes
    while left.end < len(data):
        right_end = right_start + chunk_bytes + overlap
        right = _Chunk.encode(tokenizer, data, right_start, right_end)
        common_splits = np.intersect1d(
            left.certain_cuts, right.certain_cuts, assume_unique=True
        )
        stable_splits = common_splits[
            (common_splits >= right.start + margin)
            & (common_splits <= left.end - margin)
        ]
        if len(stable_splits):
            total += left.tokens_between(counted_offset, stable_splits[0])
            left = right
            counted_offset = stable_splits[0]
            overlap = overlap_bytes
            right_start = right_end - overlap
        else:
            overlap *= 2
            left = _Chunk.encode(tokenizer, data, left.start, right_start + overlap)
    return total + left.tokens_between(counted_offset, len(data))


def with_token_counts(
    documents: DataFrame,
    tokenizer: ByteBpe,
    text_col: str = "text",
    chunk_bytes: int = 2**16,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, the full text's token count without adding special tokens.

    Chunk sizes affect only memory use, never the count. Null is treated as empty and counts as 0.
    Rows are processed independently and without a shuffle, so duplicate rows are preserved.
    """
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def count_tokens(block: TextBlock) -> pa.Array:
        counts = np.zeros(len(block), np.int64)
        fits_in_chunk = block.lengths <= chunk_bytes
        _, offsets = tokenizer_bc.value.encode(
            TextBlock.of(block.to_binaries().filter(fits_in_chunk))
        )
        counts[fits_in_chunk] = np.diff(offsets)
        for i in np.flatnonzero(~fits_in_chunk):
            data = block.data[block.offsets[i] : block.offsets[i + 1]]
            counts[i] = count_tokens_in_chunks(
                tokenizer_bc.value, data, chunk_bytes, overlap_bytes
            )
        return arrays.to_struct_array(n_bytes=block.lengths, n_tokens=counts)

    counts_struct = runtime.apply_text_udf(
        text_col, count_tokens, "n_bytes long, n_tokens long", ENCODE_BATCH_SIZE
    )
    return runtime.with_struct_fields(documents, counts_struct)
