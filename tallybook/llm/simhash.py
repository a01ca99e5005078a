"""64-bit SimHash fingerprints and neighbour search within a Hamming radius.

A text's terms are its word bigrams. Each term adds a weight of 1 + ln(count) to the bits set in its
hash and subtracts it from the others. The signs of the per-bit totals form the fingerprint.

For the search, the bits are split into blocks. Fingerprints that differ in at most `radius` bits
differ in at most `radius` blocks, so there is one table for each choice of prefix blocks, and every
pair within the radius shares a prefix in at least one table. See Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling" (2007).
"""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm import arrays, runtime
from tallybook.llm.groups import compare_in_tiles, filter_multi_member_groups
from tallybook.llm.texts import TextBlock

FINGERPRINT_BITS = 64
# Weights are fixed-point multiples of 1 / WEIGHT_SCALE, so sums are exact in any order.
WEIGHT_SCALE = 1024
# Maps each byte value to eight signs: +1 for a set bit and -1 for a clear bit.
BYTE_TO_BIT_SIGNS = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def _compute_fingerprints(block: TextBlock, term_words: int) -> pa.Array:
    terms = block.words().shingles(term_words)
    weights = np.rint(WEIGHT_SCALE * (1 + np.log(terms.counts)))
    hash_bytes = arrays.mix64(terms.hashes).view(np.uint8).reshape(-1, 8)
    bin_offsets = 256 * arrays.offsets_to_segment_ids(terms.offsets)
    bit_totals = [
        np.bincount(bin_offsets + hash_bytes[:, i], weights, 256 * len(block)).reshape(
            -1, 256
        )
        @ BYTE_TO_BIT_SIGNS
        for i in range(8)
    ]
    packed_bits = np.packbits(np.hstack(bit_totals) > 0, axis=1, bitorder="little")
    return pa.array(packed_bits.view(np.int64).ravel())


def fingerprint(text: Column | str, term_words: int = 2) -> Column:
    """Compute the SimHash of a full text of any length, as a long. Null or no words gives 0."""
    return runtime.apply_text_udf(
        text, partial(_compute_fingerprints, term_words=term_words), "long"
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


@dataclass(frozen=True)
class PermutedTables:
    """Permuted tables for a Hamming radius. More blocks mean more tables but longer prefixes."""

    radius: int = 3
    blocks: int = 6

    def __post_init__(self) -> None:
        if not 0 <= self.radius < self.blocks <= FINGERPRINT_BITS:
            raise ValueError(
                f"Needs more blocks than the radius, and at most {FINGERPRINT_BITS}"
            )

    @cached_property
    def fronts(self) -> np.ndarray:
        """The prefix bitmask of each table."""
        blocks = np.array_split(range(FINGERPRINT_BITS), self.blocks)
        masks = [sum(1 << bit for bit in block.tolist()) for block in blocks]
        prefix_masks = [
            sum(subset) for subset in combinations(masks, self.blocks - self.radius)
        ]
        return np.array(prefix_masks, np.uint64).view(np.int64)

    def search(
        self, queries: DataFrame, corpus: DataFrame, column: str = "fingerprint"
    ) -> DataFrame:
        """Return `(query, found, distance)` for distinct query-corpus pairs within the radius.

        Each pair is emitted once, by the first table in which it matches. Nulls never match.
        """
        query_entries = self._entries(queries.select(column).distinct(), "query")
        corpus_entries = self._entries(corpus.select(column).distinct(), "found")
        diff_bits = F.col("query").bitwiseXOR(F.col("found"))
        prefix_diffs = F.transform(
            self._front_masks(), lambda mask: mask.bitwiseAND(diff_bits)
        )
        return (
            query_entries.join(corpus_entries, ["table", "front"])
            .where(F.bit_count(diff_bits) <= self.radius)
            .where(F.array_position(prefix_diffs, 0) == F.col("table") + 1)
            .select("query", "found", F.bit_count(diff_bits).alias("distance"))
        )

    def with_neighbours(
        self, df: DataFrame, id_col: str = "doc_id", column: str = "fingerprint"
    ) -> DataFrame:
        """Add `n_near`, the number of other rows within the radius, and `first_near_id`.

        `first_near_id` is the minimum id among the row and its neighbours. Fingerprints are
        deduplicated before the search and large buckets are compared in tiles, so pairs are never
        materialized. Duplicate rows count as neighbours, null ids are ignored for the minimum, and
        a null fingerprint gives nulls. `df` is read twice, so materialize it first if it is
        expensive to compute.
        """
        null_id_sentinel = np.iinfo(np.int64).max
        distinct_df = runtime.stored(
            df.select(
                F.col(column).alias("id"), F.col(id_col).cast("long").alias("first")
            )
            .where("id IS NOT NULL")
            .fillna({"first": null_id_sentinel})
            .groupBy("id")
            .agg(F.count("*").alias("copies"), F.min("first").alias("first"))
        )
        entries = self._entries(distinct_df.select("id"), "id")
        # Prefixes may collide in a bucket, which costs a comparison, but tables never share one.
        n_tables = len(self.fronts)
        bucket = F.pmod(
            F.xxhash64("front"), F.lit(2**62 // n_tables)
        ) * n_tables + F.col("table")
        entries = entries.select(bucket.alias("group"), "table", "id")
        # Both sides of each join below scale with the input, so neither is safe to broadcast.
        buckets = runtime.hint_sort_merge_join(filter_multi_member_groups(entries))
        entry_key = F.struct(F.col("id").alias("bits"), "table")
        members = buckets.withColumns(
            {"id": entry_key, "open": F.lit(True), "weight": F.lit(1)}
        )
        payloads = buckets.join(distinct_df, "id").select(
            entry_key.alias("id"), "copies", "first"
        )
        matches_df = compare_in_tiles(
            members,
            runtime.hint_sort_merge_join(payloads),
            self._count_near,
            distinct_df.columns,
        )

        stats = F.struct(
            (F.sum("copies") - 1).alias("n_near"),
            F.nullif(F.min("first"), F.lit(null_id_sentinel)).alias("first_near_id"),
        )
        temp_col = runtime.unique_column_name(df, "neighbours")
        stats_df = (
            matches_df.union(distinct_df)
            .groupBy(F.col("id").alias(column))
            .agg(stats.alias(temp_col))
        )
        joined_df = runtime.skew_join_aggregate(
            df, runtime.hint_sort_merge_join(stats_df), column, "left"
        )
        return runtime.with_struct_fields(joined_df, F.col(temp_col)).drop(temp_col)

    def _front_masks(self) -> Column:
        return F.array(*[F.lit(mask).cast("long") for mask in self.fronts.tolist()])

    def _entries(self, fingerprints: DataFrame, output_col: str) -> DataFrame:
        table_masks = F.posexplode(self._front_masks()).alias("table", "mask")
        prefix = F.col(output_col).bitwiseAND(F.col("mask"))
        entries = fingerprints.toDF(output_col).dropna().select(output_col, table_masks)
        return entries.select("table", prefix.alias("front"), output_col)

    def _count_near(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        """Return the row count and minimum id of each fingerprint's neighbours.

        Pairs that match in an earlier table are skipped to avoid double counting.
        """
        left_rows, right_rows = (
            np.column_stack(
                [batch["id"].field("bits"), batch["copies"], batch["first"]]
            )
            for batch in (left, right)
        )
        diff_bits = left_rows[:, :1] ^ right_rows[:, 0]
        is_near = (np.bitwise_count(diff_bits.view(np.uint64)) <= self.radius) & (
            diff_bits != 0
        )
        for mask in self.fronts[: left["id"].field("table")[0].as_py()]:
            is_near &= (diff_bits & mask) != 0

        def aggregate(
            rows: np.ndarray, candidates: np.ndarray, matches: np.ndarray
        ) -> np.ndarray:
            min_ids = np.where(matches, candidates[:, 2], np.iinfo(np.int64).max).min(
                axis=1
            )
            return np.column_stack([rows[:, 0], matches @ candidates[:, 1], min_ids])[
                matches.any(axis=1)
            ]

        if left is right:
            return aggregate(left_rows, right_rows, is_near)
        return np.concatenate(
            [
                aggregate(left_rows, right_rows, is_near),
                aggregate(right_rows, left_rows, is_near.T),
            ]
        )
