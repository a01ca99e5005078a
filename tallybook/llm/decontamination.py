"""Detect and remove benchmark-contaminated documents using suffix arrays of the training data.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. Suffixes that match for a full window
are merged into maximal exact matches, with their offsets in the item and the document. The corpus
is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm import arrays, runtime
from tallybook.llm.suffix_arrays import SENTINEL, SuffixArray
from tallybook.llm.texts import PUNCTUATION_SPLIT_TABLE, TextBlock

SHARD_BYTES = 2**21
OCCURRENCE_BATCH_SIZE = 2**20
ITEM_END_SENTINEL = -1
MATCH_RESULT_SCHEMA = (
    "n_words long,"
    " matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
)


@dataclass(frozen=True)
class _TestSet:
    """Benchmark items encoded as one symbol array, each terminated by `ITEM_END_SENTINEL`."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    # Per suffix with a full window: position in `symbols`, item index, item offset, window length.
    starts: np.ndarray
    items: np.ndarray
    places: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_TestSet":
        words = TextBlock.of(items["text"].combine_chunks()).words(
            PUNCTUATION_SPLIT_TABLE
        )
        vocabulary, word_ids = np.unique(words.hashes, return_inverse=True)
        item_lengths = np.diff(words.offsets)
        window_lengths = np.minimum(item_lengths, window_words)
        window_counts = np.where(item_lengths > 0, item_lengths - window_lengths + 1, 0)
        item_indices = arrays.offsets_to_segment_ids(
            arrays.lengths_to_offsets(window_counts)
        )
        window_offsets = arrays.concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        return cls(
            item_ids=items["item_id"].combine_chunks(),
            vocabulary=pa.array(vocabulary),
            symbols=np.insert(
                word_ids + 1, words.offsets[1:], ITEM_END_SENTINEL
            ).astype(np.int32),
            starts=words.offsets[item_indices] + item_indices + window_offsets,
            items=item_indices,
            places=window_offsets,
            windows=window_lengths[item_indices],
        )

    def search(self, shard: TextBlock) -> pa.Array:
        """Return the word count and maximal matches for each document in the shard."""
        words = shard.words(PUNCTUATION_SPLIT_TABLE)
        word_ids = (
            pc.index_in(words.hashes, self.vocabulary)
            .fill_null(SENTINEL - 1)
            .to_numpy()
            + 1
        )
        index = SuffixArray.build(np.insert(word_ids, words.offsets[1:], SENTINEL))
        suffixes, positions, lengths = self._longest_matches(index)

        document_starts = words.offsets + np.arange(len(shard) + 1)
        offsets = np.searchsorted(positions, document_starts)
        matches = arrays.to_struct_array(
            start=positions - document_starts[arrays.offsets_to_segment_ids(offsets)],
            length=lengths,
            item_id=self.item_ids.take(self.items[suffixes]),
            item_start=self.places[suffixes],
        )
        n_words = np.diff(words.offsets)
        return arrays.to_struct_array(
            n_words=n_words, matches=arrays.to_list_array(matches, offsets)
        )

    def _longest_matches(self, index: SuffixArray) -> np.ndarray:
        """Return the benchmark suffix index, shard position and length of each maximal match.

        A maximal match is a run of matching windows that cannot be extended in either direction.
        Only the first and last window of each run are kept. Sorting both by diagonal (shard
        position minus benchmark position) pairs them up.
        """
        low, high = index.find(self.symbols, self.starts, self.windows)
        run_starts = [np.zeros((2, 0), np.int64)]
        run_ends = [np.zeros((2, 0), np.int64)]
        for batch in arrays.iter_batch_slices(
            arrays.lengths_to_offsets(high - low), OCCURRENCE_BATCH_SIZE, len(low)
        ):
            counts = high[batch] - low[batch]
            suffixes = np.repeat(np.arange(batch.start, batch.stop), counts)
            shard_pos = index.suffixes[arrays.concat_ranges(low[batch], counts)]
            benchmark_pos = self.starts[suffixes]
            hits = np.stack([suffixes, shard_pos])
            width = self.windows[suffixes]
            run_starts.append(
                hits[:, index.symbols[shard_pos - 1] != self.symbols[benchmark_pos - 1]]
            )
            run_ends.append(
                hits[
                    :,
                    index.symbols[shard_pos + width]
                    != self.symbols[benchmark_pos + width],
                ]
            )

        def sort_by_diagonal(hit_batches: list[np.ndarray]) -> np.ndarray:
            suffixes, positions = all_hits = np.hstack(hit_batches)
            return all_hits[
                :, np.lexsort([positions, positions - self.starts[suffixes]])
            ]

        (suffixes, positions), (_, last_positions) = sort_by_diagonal(
            run_starts
        ), sort_by_diagonal(run_ends)
        lengths = last_positions - positions + self.windows[suffixes]
        return np.stack([suffixes, positions, lengths])[:, np.argsort(positions)]


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    bytes_per_pass: int = 2**23,
) -> DataFrame:
    """Add each document's exact matches against the `(item_id, text)` rows of a benchmark.

    `matches` lists each maximal match of at least `window_words` words, or of an entire shorter
    item, as `(start, length, item_id, item_start)`, measured in words with zero-based offsets. The
    summary columns are `n_words`, `n_hit` (words covered by a match), `longest_match`, `item_ids`
    (distinct strings, sorted) and `contaminated`.

    The benchmark's size is computed first, then it is broadcast in chunks of about `bytes_per_pass`,
    with one pass over the corpus per chunk. Null texts have no words and match nothing, and
    duplicate items count once. An item with a null id counts toward `n_hit` but is omitted from
    `item_ids`. Each row is evaluated independently, on its full text.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), runtime.to_valid_text("text").alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_passes = max(1, math.ceil((total_bytes or 0) / bytes_per_pass))

    def search_chunk(pass_index: int) -> Column:
        chunk = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_index
        )
        test_set_bc = spark.sparkContext.broadcast(
            _TestSet.of(chunk.toArrow(), window_words)
        )
        return runtime.apply_text_udf(
            text_col,
            lambda shard: test_set_bc.value.search(shard),
            MATCH_RESULT_SCHEMA,
            SHARD_BYTES,
        )

    result_col = runtime.unique_column_name(documents, "found")
    result = F.col(result_col)
    matched_df = documents.withColumn(result_col, search_chunk(0))
    for pass_index in range(1, n_passes):
        merged_matches = F.concat(
            result["matches"], search_chunk(pass_index)["matches"]
        )
        matched_df = runtime.stored(matched_df).withColumn(
            result_col, result.withField("matches", merged_matches)
        )

    matches = F.sort_array(result["matches"])
    summary = {
        "n_words": result["n_words"],
        "matches": matches,
        "n_hit": _count_covered_words(matches),
        "longest_match": F.coalesce(F.array_max(matches["length"]), F.lit(0)),
        "item_ids": F.sort_array(F.array_distinct(F.array_compact(matches["item_id"]))),
        "contaminated": F.size(result["matches"]) > 0,
    }
    return matched_df.withColumns(summary).drop(result_col)


def _count_covered_words(sorted_matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        n_covered = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(n_covered.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    initial = F.struct(zero.alias("words"), zero.alias("end"))
    return F.aggregate(sorted_matches, initial, merge_interval)["words"]


def longest_match_per_item(matched_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return each matched item's longest match in the output of `with_benchmark_matches`.

    Matches are compared across all shards. Ties are broken by the smallest document id, then by
    the earliest offset in that document.
    """
    matches = matched_df.select(F.col(id_col).alias("document"), F.inline("matches"))
    sort_key = F.struct(
        (-F.col("length")).alias("shortness"), "document", "start", "item_start"
    )
    return (
        matches.groupBy("item_id")
        .agg(F.count("*").alias("n_matches"), F.min(sort_key).alias("best"))
        .select(
            "item_id",
            "n_matches",
            (-F.col("best.shortness")).alias("length"),
            F.col("best.document").alias(id_col),
            "best.start",
            "best.item_start",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows for which `with_benchmark_matches` finds no match, preserving the schema."""
    nested_df = documents.select(F.struct("*").alias("row"))
    matched_df = with_benchmark_matches(
        nested_df, benchmark, window_words, f"row.{text_col}"
    )
    return matched_df.where(~F.col("contaminated")).select("row.*")
