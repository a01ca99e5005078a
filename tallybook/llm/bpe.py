"""Byte-level BPE encoding and decoding, using forced-boundary splitting to encode.

A merge can only join two bytes that are adjacent in some vocabulary token. Every other byte pair,
like every pre-tokenizer split, forces a token boundary. Texts are split at these forced boundaries,
the fragments are deduplicated and encoded independently, and the results are concatenated. The
token ids match those of the tokenizers library.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.models import BPE

from tallybook.llm import arrays, runtime
from tallybook.llm.pretokens import find_pretoken_boundaries
from tallybook.llm.texts import TextBlock

ENCODE_BATCH_SIZE = 2**21
# Fragments up to this length use vectorized merging, one per matrix row. Longer ones are rare.
MATRIX_WIDTH = 40

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_UNICODE = {
    byte: 0x100 + i
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}
UNICODE_TO_BYTE = {code_point: byte for byte, code_point in BYTE_TO_UNICODE.items()}


def _token_to_str(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_UNICODE)


def _str_to_token(token_str: str) -> bytes:
    return token_str.translate(UNICODE_TO_BYTE).encode("latin-1", "ignore")


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


@dataclass(frozen=True, eq=False)
class ByteBpe:
    """A byte-level BPE tokenizer.

    `tokens` maps each id to its bytes, and `byte_ids` maps each single byte to its id. `merges` has
    one (left id, right id, merged id) row per rank. `special_ids` maps special tokens to their ids;
    each is encoded as a single id wherever it occurs in a text.
    """

    tokens: TextBlock
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[bytes, int]

    def __reduce__(self):
        return ByteBpe, (self.tokens, self.byte_ids, self.merges, self.special_ids)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "ByteBpe":
        """Load a tokenizers library JSON file from `directory`, by default `$TOKENIZER_DIR`.

        Truncation and padding settings are ignored. Raises ValueError if forced-boundary splitting
        is not valid for the tokenizer, for example because it normalizes text.
        """
        config = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"),
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            ),
            model.get("ignore_merges"),
            *(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            ),
        ]
        if any(unsupported):
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")

        vocab = model["vocab"]
        special_ids = {token["content"].encode(): token["id"] for token in added_tokens}
        id_to_token = {
            token_id: _str_to_token(token) for token, token_id in vocab.items()
        }
        id_to_token |= {token_id: token for token, token_id in special_ids.items()}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            tokens=TextBlock.of(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
            ),
            byte_ids=np.array(
                [vocab[_token_to_str(bytes([byte]))] for byte in range(256)], np.int32
            ),
            merges=np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
            ),
            special_ids=special_ids,
        )

    @cached_property
    def forced_boundaries(self) -> np.ndarray:
        """Boolean lookup table indexed by 16-bit byte pair: true if no token contains the pair."""
        is_forced = np.ones(2**16, bool)
        is_forced[_byte_pairs(self.tokens.data)[~self.tokens.edges()[1:-1]]] = False
        return is_forced

    def certain_cuts(self, block: TextBlock) -> np.ndarray:
        """Return the byte positions that no token can span, including each text's start and end."""
        edges = block.edges()
        special_spans = self._special_spans(block)
        for start, end in special_spans:
            edges[start] = edges[end] = True
        is_boundary = find_pretoken_boundaries(block, edges)
        is_boundary[1:-1] |= self.forced_boundaries[_byte_pairs(block.data)]
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Encode all texts and return the flat token ids and per-text offsets."""
        boundaries = self.certain_cuts(block)
        ids, offsets = self.encode_fragments(TextBlock(block.data, boundaries))
        return ids, offsets[np.searchsorted(boundaries, block.offsets)]

    def encode_fragments(self, fragments: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Encode fragments split at forced boundaries. Return flat ids and per-fragment offsets."""
        dict_array = fragments.to_binaries().dictionary_encode()
        distinct = TextBlock.of(dict_array.dictionary)
        # A fragment never has more ids than bytes, so its ids can be staged at its byte offset.
        id_buffer = np.full(len(distinct.data), -1, np.int32)
        counts = np.zeros(len(distinct), np.int64)
        for indices, ids in self._merged(distinct):
            counts[indices] = ids.shape[1]
            id_buffer[distinct.offsets[indices][:, None] + np.arange(ids.shape[1])] = (
                ids
            )
        encodings = arrays.to_list_array(
            id_buffer[id_buffer >= 0], arrays.lengths_to_offsets(counts)
        )
        return arrays.from_list_array(encodings.take(dict_array.indices))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to text, skipping unknown ids and keeping special tokens."""
        in_vocab = (ids >= 0) & (ids < len(self.tokens))
        indices = pa.array(
            np.where(in_vocab, ids, 0).astype(np.int32, copy=False), mask=~in_vocab
        )
        token_bytes = TextBlock.of(self.tokens.to_binaries().take(indices))
        return TextBlock(token_bytes.data, token_bytes.offsets[offsets]).to_strings()

    def _merged(self, fragments: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges, yielding fragment indices and a matrix with one row of ids for each."""
        lengths = fragments.lengths
        for special_token, special_id in self.special_ids.items():
            if (index := fragments.to_binaries().index(special_token).as_py()) >= 0:
                lengths[index] = 0
                yield np.array([index]), np.array([[special_id]])
        for index in np.flatnonzero(lengths > MATRIX_WIDTH):
            tokens = self._heap_merger.tokenize(_token_to_str(fragments[index]))
            yield np.array([index]), np.array([[token.id for token in tokens]])

        # Each iteration adds the fragments of the current width, then applies each row's best merge.
        indices = np.zeros(0, np.int64)
        ids, ranks = np.zeros((2, 0, MATRIX_WIDTH), np.int32)
        for width in range(MATRIX_WIDTH, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            data = fragments.data[
                fragments.offsets[new_indices][:, None] + np.arange(width)
            ]
            initial_ranks = np.full(data.shape, len(self.merges), np.int32)
            initial_ranks[:, :-1] = self._byte_pair_ranks[_byte_pairs(data.T).T]
            indices = np.append(indices, new_indices)
            ids = np.vstack([ids, self.byte_ids[data]])
            ranks = np.vstack([ranks, initial_ranks])
            if len(indices):
                has_merge, finished_ids, ids, ranks = self._merge_once(ids, ranks)
                yield indices[~has_merge], finished_ids
                indices = indices[has_merge]
            else:
                ids, ranks = ids[:, 1:], ranks[:, 1:]

    def _merge_once(self, ids: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge the leftmost lowest-rank pair in each row. Rank i applies to ids i and i + 1.

        Returns a mask of the merged rows, the finished rows' ids, and the merged rows' ids and ranks.
        """
        (n_rows, width), no_merge_rank = ids.shape, len(self.merges)
        best_pos = ranks.argmin(axis=1)
        min_ranks = ranks.ravel()[width * np.arange(n_rows) + best_pos]
        has_merge = min_ranks < no_merge_rank
        rows = np.flatnonzero(has_merge)
        best_pos = best_pos[has_merge]
        keep_mask = np.repeat(has_merge, width)
        keep_mask[width * rows + best_pos] = False
        finished_ids = ids[~has_merge]
        ids = ids.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]

        merged_pos = (width - 1) * np.arange(len(rows)) + best_pos
        ids[merged_pos] = self.merges[:, 2][min_ranks[has_merge]]
        stale_pos = np.append(
            merged_pos[best_pos > 0] - 1, merged_pos[best_pos < width - 2]
        )
        ranks[stale_pos] = self._ranks(ids[stale_pos], ids[stale_pos + 1])
        return (
            has_merge,
            finished_ids,
            ids.reshape(len(rows), width - 1),
            ranks.reshape(len(rows), width - 1),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank, using `len(self.merges)` for pairs with no merge."""
        ranks = self._pair_index.get_indexer(
            left.astype(np.int64) * len(self.tokens) + right
        )
        return np.where(ranks < 0, len(self.merges), ranks)

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(
            self.merges[:, 0].astype(np.int64) * len(self.tokens) + self.merges[:, 1]
        )

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        return self._ranks(
            self.byte_ids.repeat(256), np.tile(self.byte_ids, 256)
        ).astype(np.int32)

    @cached_property
    def _heap_merger(self) -> BPE:
        token_strs = list(map(_token_to_str, self.tokens))
        pairs = [
            (token_strs[left], token_strs[right])
            for left, right, _ in self.merges.tolist()
        ]
        return BPE(
            {token: token_id for token_id, token in enumerate(token_strs)}, pairs
        )

    def _special_spans(self, block: TextBlock) -> list[tuple[int, int]]:
        data = block.data.tobytes()
        found_tokens = sorted(
            (s for s in self.special_ids if s in data), key=len, reverse=True
        )
        if not found_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
        offsets = block.offsets.tolist()
        text_spans = zip(offsets, offsets[1:])
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ]


def with_token_ids(
    documents: DataFrame,
    tokenizer: ByteBpe,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add `token_ids` and `n_tokens`, plus the round-tripped text as `decoded` if `decode` is set.

    No padding, truncation or extra special tokens are applied. Null text is treated as empty and
    has no ids. Rows are encoded independently without a shuffle, and duplicates are preserved.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_block(block: TextBlock) -> pa.Array:
        ids, offsets = tokenizer_bc.value.encode(block)
        fields = {
            "token_ids": arrays.to_list_array(ids, offsets),
            "n_tokens": np.diff(offsets),
        }
        if decode:
            fields["decoded"] = tokenizer_bc.value.decode(ids, offsets)
        return arrays.to_struct_array(**fields)

    return_type = "token_ids array<int>, n_tokens long" + (
        ", decoded string" if decode else ""
    )
    encoded = runtime.apply_text_udf(
        text_col, encode_block, return_type, ENCODE_BATCH_SIZE
    )
    return runtime.with_struct_fields(documents, encoded)


def with_decoded_text(
    df: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids_col`.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    runtime.ship_library(df.sparkSession)
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in arrays.iter_batch_slices(
                batch.offsets.to_numpy(), ENCODE_BATCH_SIZE, len(batch)
            ):
                yield tokenizer_bc.value.decode(*arrays.from_list_array(batch[chunk]))

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "string")(ids_col))
