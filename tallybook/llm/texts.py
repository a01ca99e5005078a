"""Batches of texts stored in one UTF-8 byte array, for vectorized word splitting and hashing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallybook.llm import arrays

BLOCK_BYTES = 2**19
# A block holds at most 2**TEXT_INDEX_BITS texts, so a text index and a shingle hash fit in 64 bits.
TEXT_INDEX_BITS = 10
SHINGLE_BITS = 64 - TEXT_INDEX_BITS

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\x0b\x0c\r"
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_normalization_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITE_SPACE_SPLIT_TABLE = make_normalization_table(WHITE_SPACE)
PUNCTUATION_SPLIT_TABLE = make_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct word n-grams as sorted hashes, with their counts in that text."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Words:
    """Each text's words in order, as 64-bit hashes and lengths in bytes."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def shingles(self, size: int) -> Shingles:
        """Hash n-grams of `size` words. A text with 1 to `size - 1` words yields one shingle."""
        text_ids = arrays.offsets_to_segment_ids(self.offsets)
        n_words = len(self.hashes)
        remaining = self.offsets[1:][text_ids] - np.arange(n_words)
        sums = np.zeros(n_words, np.uint64)
        for step, factor in enumerate(
            arrays.random_odd_constants(min(size, n_words), seed=1)
        ):
            sums[: n_words - step] += (
                self.hashes[step:] * factor * (remaining[: n_words - step] > step)
            )
        is_shingle_start = remaining >= size
        is_shingle_start[self.offsets[:-1][np.diff(self.offsets) > 0]] = True

        packed_keys = arrays.mix64(sums[is_shingle_start]) >> np.uint64(TEXT_INDEX_BITS)
        packed_keys |= text_ids[is_shingle_start].astype(np.uint64) << np.uint64(
            SHINGLE_BITS
        )
        packed_keys.sort()
        run_offsets = arrays.run_offsets(packed_keys)
        distinct_keys = packed_keys[run_offsets[:-1]]
        all_text_ids = np.arange(len(self.offsets), dtype=np.uint64)
        offsets = np.searchsorted(
            distinct_keys >> np.uint64(SHINGLE_BITS), all_text_ids
        )
        return Shingles(
            distinct_keys & np.uint64(2**SHINGLE_BITS - 1),
            np.diff(run_offsets),
            offsets,
        )


@dataclass(frozen=True)
class TextBlock:
    """A batch of texts in one byte buffer, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str | bytes | None]) -> "TextBlock":
        """Create a block view of string or binary values. Null is treated as empty text."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.large_binary())
        if len(texts) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]].tobytes()

    @property
    def lengths(self) -> np.ndarray:
        """Each text's size in bytes."""
        return np.diff(self.offsets)

    def to_binaries(self) -> pa.Array:
        """Return the texts as an Arrow binary array, without copying."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        """Return the texts as an Arrow string array, replacing invalid UTF-8 with U+FFFD."""
        try:
            return self.to_binaries().cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in self], pa.string()
            )

    def split(
        self, max_bytes: int, max_texts: int = 2**TEXT_INDEX_BITS
    ) -> Iterator["TextBlock"]:
        """Yield smaller blocks of whole texts. A text over `max_bytes` gets its own block."""
        for batch_slice in arrays.iter_batch_slices(self.offsets, max_bytes, max_texts):
            offsets = self.offsets[batch_slice.start : batch_slice.stop + 1]
            yield TextBlock(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry translation table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def edges(self) -> np.ndarray:
        """Return a mask of text boundaries over all byte offsets, including the end offset."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def words(self, table: bytes = WHITE_SPACE_SPLIT_TABLE) -> Words:
        """Normalize with a table from `make_normalization_table` and split into words on spaces."""
        normalized = self.translated(table)
        is_boundary = self.edges()
        in_word = np.pad(normalized != SPACE, 1)
        starts = np.flatnonzero(in_word[1:] & (is_boundary | ~in_word[:-1]))
        ends = np.flatnonzero(in_word[:-1] & (is_boundary | ~in_word[1:]))
        hashes = span_hashes(normalized, starts, ends)
        return Words(hashes, ends - starts, np.searchsorted(starts, self.offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading eight bytes at a time."""
    lanes = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = arrays.mix64(lanes[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_lanes = (lengths[long_spans] - 1) // 8
    lane_offsets = 8 * arrays.concat_ranges(np.ones_like(n_tail_lanes), n_tail_lanes)
    tail_lanes = lanes[np.repeat(starts[long_spans], n_tail_lanes) + lane_offsets]
    tail_lanes &= LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths[long_spans], n_tail_lanes) - lane_offsets, 8)
    ]
    tail_lanes = arrays.mix64(arrays.mix64(tail_lanes) + lane_offsets.astype(np.uint64))
    hashes[long_spans] += arrays.reduce_segments(
        np.add, tail_lanes, arrays.lengths_to_offsets(n_tail_lanes)
    )
    return arrays.mix64(hashes + lengths.astype(np.uint64))
