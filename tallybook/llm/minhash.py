"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

1. Compute a signature for each document in one scan, and deduplicate identical shingle sets.
2. Split signatures into chunks. Two that differ in at most `radius` positions have, by the
   pigeonhole principle, a chunk with at most `chunk_errors` mismatches. Each chunk is indexed once
   for every combination of masked positions, so every such pair shares a bucket key.
3. Group signatures that share a key and lie within the radius into candidate clusters.
4. Verify the candidate pairs within each cluster against the full shingle sets.

See Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing" (2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm import arrays, runtime
from tallybook.llm.components import connected_components
from tallybook.llm.groups import filter_multi_member_groups, find_spanning_edges
from tallybook.llm.texts import TextBlock

SKETCH_SCHEMA = "n_shingles long, digest long, signature array<smallint>"
# Number of shingles per unit of document weight when packing documents into comparison tiles.
SHINGLES_PER_BIN = 512
MAX_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class HammingIndex:
    """An index for finding signatures of `length` symbols within Hamming distance `radius`."""

    length: int
    radius: int
    chunk_errors: int = 1

    @cached_property
    def probes(self) -> list[tuple[int, ...]]:
        """The signature positions in each bucket key: a chunk minus `chunk_errors` positions."""
        chunks = np.array_split(
            range(self.length), self.radius // (self.chunk_errors + 1) + 1
        )
        if len(chunks[-1]) <= self.chunk_errors:
            raise ValueError(
                f"{self.length} hashes are too few for a radius of {self.radius}"
            )
        return [
            positions
            for chunk in chunks
            for positions in combinations(
                chunk.tolist(), len(chunk) - self.chunk_errors
            )
        ]

    def keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand each `(id, payload)` row into one `(group, id)` row per probe."""
        salts = arrays.random_odd_constants(self.length, seed=2)
        for batch in batches:
            symbol_hashes = arrays.mix64(
                self._symbols(batch["payload"]).astype(np.uint64) + salts
            )
            for probe in self.probes:
                bucket_keys = symbol_hashes[:, probe].sum(axis=1).view(np.int64)
                yield pa.record_batch([bucket_keys, batch["id"]], ["group", "id"])

    def holds(self, left: Column, right: Column, reach: int = 1) -> Column:
        """Return whether the signatures' Hamming distance is at most `reach` times the radius."""
        mismatches = F.array_remove(F.zip_with(left, right, lambda a, b: a != b), False)
        return F.size(mismatches) <= reach * self.radius

    def matrix(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Evaluate `holds` for every pair of left and right signatures."""
        left_symbols = self._symbols(left)
        right_symbols = self._symbols(right)
        batch_size = max(1, MAX_MATRIX_CELLS // right_symbols.size)
        distances = [
            (left_symbols[start : start + batch_size, None] != right_symbols).sum(
                axis=2, dtype=np.uint16
            )
            for start in range(0, len(left_symbols), batch_size)
        ]
        return np.concatenate(distances) <= self.radius

    def clusters(self, signatures_df: DataFrame) -> DataFrame:
        """Return `(group, id, centrality)` for `(id, payload)` rows with a match within the radius.

        A group is a connected component of all pairs within the radius. `centrality` counts a
        signature's bucket key collisions, so it is highest for the most representative member.
        """
        buckets_df = filter_multi_member_groups(
            runtime.map_batches(signatures_df, self.keys, "group long, id long")
        )
        centrality_df = buckets_df.groupBy("id").agg(F.sum("size").alias("centrality"))
        nodes_df = runtime.stored(
            signatures_df.join(centrality_df, "id").withColumn("weight", F.lit(1))
        )
        components_df = connected_components(
            find_spanning_edges(buckets_df, nodes_df, self)
        )
        return components_df.join(nodes_df, "id").selectExpr(
            "component AS group", "id", "centrality"
        )

    def _symbols(self, signatures: pa.Array) -> np.ndarray:
        return signatures.flatten().to_numpy().reshape(-1, self.length)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Two documents match if their shingle sets have a Jaccard similarity of at least `percent`. A
    shingle is `shingle_words` consecutive words, split on whitespace with ASCII letters lowercased.
    A signature keeps the lowest `bits` bits of `n_hashes` minimum hashes. The search radius is the
    smallest for which a pair exactly at the threshold is missed with a probability below
    `miss_rate`; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 96
    bits: int = 16
    chunk_errors: int = 1
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and 1 <= self.bits <= 16 and self.shingle_words > 0
        ):
            raise ValueError(
                "Needs a percent of 1 to 100, 1 to 16 bits and a word per shingle"
            )

    @property
    def index(self) -> HammingIndex:
        """The Hamming index, with its radius derived from the threshold and the miss rate."""
        n = self.n_hashes
        p_mismatch = (1 - self.percent / 100) * (1 - 2**-self.bits)
        tail_prob = 0.0
        for radius in range(n, -1, -1):
            tail_prob += (
                math.comb(n, radius)
                * p_mismatch**radius
                * (1 - p_mismatch) ** (n - radius)
            )
            if tail_prob >= self.miss_rate:
                break
        return HammingIndex(n, radius, self.chunk_errors)

    def sketches(self, block: TextBlock) -> pa.Array:
        """Compute each text's distinct shingle count, shingle set digest and MinHash signature."""
        shingles = block.words().shingles(self.shingle_words)
        sizes = np.diff(shingles.offsets)
        hashes = shingles.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        min_hashes = np.zeros((len(block), self.n_hashes), np.uint32)
        for i, multiplier in enumerate(
            arrays.random_odd_constants(self.n_hashes, 3).astype(np.uint32)
        ):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                hashes * multiplier, shingles.offsets[non_empty]
            )
        symbols = (min_hashes & (2**self.bits - 1)).astype(np.int16).ravel()
        digests = arrays.reduce_segments(
            np.add, arrays.mix64(shingles.hashes), shingles.offsets
        )
        return arrays.to_struct_array(
            n_shingles=sizes,
            digest=digests.view(np.int64),
            signature=arrays.to_list_array(
                symbols, np.arange(len(block) + 1) * self.n_hashes
            ),
        )

    def sets(self, block: TextBlock) -> pa.Array:
        """Return each text's full set of shingle hashes."""
        shingles = block.words().shingles(self.shingle_words)
        return arrays.to_list_array(shingles.hashes.view(np.int64), shingles.offsets)

    def holds(self, left: Column, right: Column, reach: int = 1) -> Column:
        """Return whether the sets' Jaccard distance is at most `reach` times the match distance."""
        intersection_size = F.size(F.array_intersect(left, right)).cast("long")
        return self._reached(
            intersection_size, F.size(left).cast("long") + F.size(right), reach
        )

    def matrix(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Evaluate `holds` for every pair of left and right sets."""
        sizes = [
            sets.value_lengths().to_numpy().astype(np.int64) for sets in (left, right)
        ]
        return self._reached(_intersection_sizes(left, right), np.add.outer(*sizes))

    def _reached(self, intersection_size, total_size, reach: int = 1):
        min_percent = 100 - reach * (100 - self.percent)
        return intersection_size * (100 + min_percent) >= total_size * min_percent


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in bounded batches."""
    common_shingles = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )
    batch_size = max(1, MAX_MATRIX_CELLS // max(len(left), len(right)))

    def iter_incidence_matrices(sets: pa.Array) -> Iterator[np.ndarray]:
        values, offsets = arrays.from_list_array(sets)
        order = np.argsort(values)
        values = values[order]
        set_ids = arrays.offsets_to_segment_ids(offsets)[order]
        for start in range(0, len(common_shingles), batch_size):
            shingles = common_shingles[start : start + batch_size]
            first_indices = np.searchsorted(values, shingles)
            counts = np.searchsorted(values, shingles, "right") - first_indices
            incidence = np.zeros((len(sets), len(shingles)), np.float32)
            columns = np.repeat(np.arange(len(shingles)), counts)
            incidence[set_ids[arrays.concat_ranges(first_indices, counts)], columns] = 1
            yield incidence

    sizes = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(left), iter_incidence_matrices(right)
    ):
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def cluster_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its integer id, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the document's connected component, and `kept` flags the
    document with that id. Null texts and texts without words match nothing. Duplicate input rows
    produce duplicate output rows, and rows that share an id are each clustered by their own text.
    Rows with a null id are matched normally but never `kept`, and a cluster of only such rows has a
    null `component_id`. Texts are never truncated, empty input gives empty output, and other
    columns are ignored.
    """
    sketches_df, sets_df = _classify(documents, config, id_col, text_col)
    min_ids_df = sets_df.groupBy("class").agg(F.min("key.id").alias("component_id"))
    clusters_df = runtime.skew_join_aggregate(
        sets_df.select("content", "class"), min_ids_df, "class"
    )
    is_kept = F.coalesce(F.col("key.id") == F.col("component_id"), F.lit(False))
    return sketches_df.join(clusters_df, "content", "left").select(
        F.col("key.id").alias(id_col),
        "n_shingles",
        "component_id",
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster, preserving all columns.

    The row with the smallest id is kept. A null id is kept only if all ids in its cluster are null.
    """
    _, sets_df = _classify(documents, config, id_col, text_col)
    kept_keys_df = runtime.stored(sets_df.groupBy("class").agg(_min_row_key()))
    key_col = runtime.unique_column_name(documents, "key")
    keyed_df = documents.withColumn(key_col, runtime.row_key(id_col, text_col))
    kept_df = keyed_df.join(
        kept_keys_df.select(F.col("key").alias(key_col)), key_col, "semi"
    )
    return kept_df.dropDuplicates([key_col]).drop(key_col)


def _min_row_key() -> Column:
    return F.min(F.struct(F.isnull("key.id"), "key"))["key"].alias("key")


def _classify(
    documents: DataFrame, config: MinHashConfig, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `content`, and each distinct content's minimum key and `class`."""
    texts_df = documents.select(runtime.row_key(id_col, text_col), text_col).toDF(
        "key", "text"
    )
    sketch = runtime.apply_text_udf("text", config.sketches, SKETCH_SCHEMA)
    # Empty shingle sets must not match each other, so salt their hash with the row key.
    empty_set_salt = F.when(F.col("n_shingles") == 0, F.col("key"))
    sketches_df = runtime.stored(
        runtime.with_struct_fields(texts_df, sketch)
        .withColumn(
            "content",
            F.struct("digest", F.xxhash64("signature", empty_set_salt).alias("check")),
        )
        .drop("text", "digest")
    )

    # One node per distinct shingle set. Materialize the nondeterministic ids before using them.
    nodes_df = runtime.stored(
        sketches_df.groupBy("content", "n_shingles")
        .agg(_min_row_key(), F.first("signature").alias("payload"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    clusters_df = config.index.clusters(
        nodes_df.where("n_shingles > 0").select("id", "payload")
    )
    candidates_df = runtime.stored(
        clusters_df.join(nodes_df.select("id", "key", "n_shingles"), "id")
        .join(texts_df, "key")
        .dropDuplicates(["key"])
        .withColumn("weight", F.ceil(F.col("n_shingles") / SHINGLES_PER_BIN))
        .withColumn(
            "payload", runtime.apply_text_udf("text", config.sets, "array<long>")
        )
        .drop("text")
    )
    components_df = connected_components(
        find_spanning_edges(candidates_df, candidates_df, config)
    )
    sets_df = nodes_df.join(components_df, "id", "left")
    return sketches_df, sets_df.select(
        "content", "key", F.coalesce("component", "id").alias("class")
    )
