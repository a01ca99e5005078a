"""Document quality scoring by Bradley-Terry pairwise ranking.

A document's strength is a weighted sum of its features: text statistics and hashed word
frequencies. One document is preferred to another with probability sigmoid(difference of
strengths), and the weights minimize that logistic loss over preference pairs. Only differences in
strength are meaningful, so the quality threshold is set at a quantile of the whole corpus.
"""

import math
import string
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm import arrays, runtime
from tallybook.llm.optimize import minimize
from tallybook.llm.texts import SPACE, Shingles, TextBlock, Words

# Byte classes whose relative frequency in a text is used as a quality signal.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\r\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'-",
    "brackets": b"()[]{}<>",
    "bars": b"|/\\_=",
    "symbols": b"#$%&*+@^`~",
    "beyond_ascii": bytes(range(128, 256)),
    "control_characters": bytes([*range(32), 127]),
}
BYTE_TO_CLASS = bytes(
    [byte in members for members in BYTE_CLASSES.values()].index(True)
    for byte in range(256)
)
# Swap line feeds and spaces so that the word splitter splits a text into lines.
LINE_SPLIT_TABLE = bytes.maketrans(b"\n ", bytes([SPACE]) + b"\n")
SIGNALS = (
    *BYTE_CLASSES,
    "log_words",
    "brevity",
    "log_word_length",
    "short_words",
    "long_words",
    "commonest_word",
    "distinct_words",
    "distinct_triples",
    "distinct_lines",
    "log_line_words",
)
WORD_BUCKETS = 2**12
N_FEATURES = len(SIGNALS) + WORD_BUCKETS
SPARSE_ROW_SCHEMA = "array<struct<column: smallint, value: float>>"
STRENGTH_STEPS = 256
MAX_STRENGTH = 200


def _compute_signals(
    block: TextBlock, words: Words, vocabulary: Shingles
) -> np.ndarray:
    n_classes = len(BYTE_CLASSES)
    flat_indices = np.repeat(n_classes * np.arange(len(block)), block.lengths)
    flat_indices += block.translated(BYTE_TO_CLASS)
    class_counts = np.bincount(flat_indices, minlength=n_classes * len(block)).reshape(
        -1, n_classes
    )

    lines = block.words(LINE_SPLIT_TABLE)
    n_words, n_lines = (
        np.maximum(np.diff(tokens.offsets), 1) for tokens in (words, lines)
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.reduce_segments(np.add, values, words.offsets) / n_words

    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(block.lengths, 1)[:, None]),
            np.log(n_words),
            n_words**-0.5,
            np.log1p(average_over_words(words.lengths)),
            average_over_words(words.lengths <= 3),
            average_over_words(words.lengths >= 20),
            arrays.reduce_segments(np.maximum, vocabulary.counts, vocabulary.offsets)
            / n_words,
            np.diff(vocabulary.offsets) / n_words,
            np.diff(words.shingles(3).offsets) / np.maximum(n_words - 2, 1),
            np.diff(lines.shingles(1).offsets) / n_lines,
            np.log(n_words / n_lines),
        ]
    )


@dataclass(frozen=True)
class Features:
    """A CSR feature matrix with one row per text: `SIGNALS` followed by hashed word buckets."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> "Features":
        """Extract features from a block of texts.

        Each bucket holds the square root of its relative frequency, so the word features of a text
        have unit L2 norm.
        """
        words = block.words()
        vocabulary = words.shingles(1)
        buckets = len(SIGNALS) + vocabulary.hashes.view(np.int64) % WORD_BUCKETS
        flat_indices = (
            N_FEATURES * arrays.offsets_to_segment_ids(vocabulary.offsets) + buckets
        )
        counts = np.bincount(flat_indices, vocabulary.counts, N_FEATURES * len(block))
        matrix = counts.astype(np.float32).reshape(-1, N_FEATURES)
        matrix = np.sqrt(matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1))
        matrix[:, : len(SIGNALS)] = _compute_signals(block, words, vocabulary)
        nonzero = np.flatnonzero(matrix != 0)
        offsets = np.searchsorted(nonzero, N_FEATURES * np.arange(len(block) + 1))
        return cls(
            (nonzero % N_FEATURES).astype(np.int16), matrix.ravel()[nonzero], offsets
        )

    @classmethod
    def from_arrow(cls, rows: pa.ListArray) -> "Features":
        """Rebuild the matrix from the output of `to_arrow`."""
        columns, values = (child.to_numpy() for child in rows.flatten().flatten())
        return cls(
            columns, values, arrays.lengths_to_offsets(rows.value_lengths().to_numpy())
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow array matching `SPARSE_ROW_SCHEMA`."""
        entries = arrays.to_struct_array(column=self.columns, value=self.values)
        return arrays.to_list_array(entries, self.offsets)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return arrays.reduce_segments(
            np.add, weights[self.columns] * self.values, self.offsets
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each column, weighted by `row_weights`."""
        terms = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, terms, N_FEATURES)

    def signals(self) -> np.ndarray:
        """Return the `SIGNALS` columns as a dense matrix."""
        dense = np.zeros((len(self.offsets) - 1, len(SIGNALS)))
        entries = np.flatnonzero(self.columns < len(SIGNALS))
        rows = np.searchsorted(self.offsets, entries, "right") - 1
        dense[rows, self.columns[entries]] = self.values[entries]
        return dense


def _verdicts(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one `(doc_id, good)` row per document, excluding null and conflicting labels."""
    binary_df = labels_df.select(
        "doc_id", (F.col(label_col).cast("int") > 0).alias("good")
    ).dropna()
    per_doc_df = binary_df.groupBy("doc_id").agg(
        F.min("good").alias("good"), F.max("good").alias("any")
    )
    return per_doc_df.where(F.col("good") == F.col("any")).drop("any")


def preferences_from_labels(
    labels_df: DataFrame,
    label_col: str = "quality",
    bucket_size: int = 128,
    rivals: int = 4,
) -> DataFrame:
    """Build `(winner, loser)` preference pairs from 0/1 labels, at most `rivals` per document.

    Documents are hashed into buckets of about `bucket_size`, within which positives are paired with
    negatives round-robin. Null and conflicting labels are excluded, and duplicates count once.
    """
    clean_labels_df = runtime.stored(_verdicts(labels_df, label_col))
    n_buckets = max(1, clean_labels_df.count() // bucket_size)
    buckets_df = clean_labels_df.groupBy(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets))
    ).agg(
        F.sort_array(F.collect_list(F.when(F.col("good"), F.col("doc_id")))).alias(
            "winners"
        ),
        F.sort_array(F.collect_list(F.when(~F.col("good"), F.col("doc_id")))).alias(
            "losers"
        ),
    )
    n_winners = F.size("winners")
    n_losers = F.size("losers")
    return (
        buckets_df.where((n_winners > 0) & (n_losers > 0))
        .withColumn(
            "seat", F.explode(F.sequence(F.lit(1), F.greatest(n_winners, n_losers)))
        )
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(1), F.least(n_losers, F.lit(rivals))))
        )
        .select(
            F.get("winners", F.col("seat") % n_winners).alias("winner"),
            F.get("losers", (F.col("seat") + F.col("shift")) % n_losers).alias("loser"),
        )
    )


@dataclass(frozen=True)
class Ranker:
    """A linear model over `Features`, centred so the mean strength over training pairs is 0."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(N_FEATURES))
    centre: float = 0.0

    @classmethod
    def fit(
        cls, features: Features, winners: np.ndarray, losers: np.ndarray, ridge: float
    ) -> "Ranker":
        """Fit L2-regularized maximum likelihood weights from paired winner and loser row indices."""
        signals = features.signals()
        scales = np.ones(N_FEATURES, np.float32)
        signal_diffs = signals[winners] - signals[losers]
        scales[: len(SIGNALS)] = np.maximum(
            np.sqrt(np.mean(signal_diffs**2, axis=0)), 0.01
        )
        scaled_features = replace(
            features, values=features.values / scales[features.columns]
        )
        penalty = ridge * len(winners)

        def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            strengths = scaled_features.times(weights)
            margins = strengths[winners] - strengths[losers]
            residuals = np.exp(-np.logaddexp(0, margins))
            winner_sums, loser_sums = (
                np.bincount(rows, residuals, len(strengths))
                for rows in (winners, losers)
            )
            loss = np.logaddexp(0, -margins).sum() + penalty / 2 * weights @ weights
            return (
                loss,
                scaled_features.column_sums(loser_sums - winner_sums)
                + penalty * weights,
            )

        weights = minimize(compute_loss_and_gradient, np.zeros(N_FEATURES)) / scales
        return cls(
            weights, float(features.times(weights)[np.append(winners, losers)].mean())
        )

    def strengths(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return `(doc_id, strength)` for each row, materialized to avoid rescanning the texts.

        Texts are never truncated, and null is treated as the empty string. Null ids and duplicate
        rows are preserved, other columns are ignored, and empty input gives empty output.
        """

        def compute_strengths(block: TextBlock) -> pa.Array:
            return pa.array(Features.of(block).times(self.weights) - self.centre)

        strength = runtime.apply_text_udf(text_col, compute_strengths, "double")
        return runtime.stored(
            documents.select(id_col, strength).toDF("doc_id", "strength")
        )


def fit_ranker(
    documents: DataFrame,
    preferences_df: DataFrame,
    max_pairs: int = 10_000,
    ridge: float = 1e-3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Ranker:
    """Fit a ranker on a hash-based sample of at most `max_pairs` `(winner, loser)` id pairs.

    Only the sampled ids are broadcast, and at most `N_FEATURES` values per id are collected to the
    driver. If several texts share an id, the first in byte order is used. Pairs that reference an
    unknown document are skipped. If no pairs remain, all documents get the same strength.
    """
    all_pairs_df = runtime.stored(preferences_df.select("winner", "loser"))
    pairs_df = runtime.stored(runtime.hash_sample(all_pairs_df, max_pairs))
    ids_df = pairs_df.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    sparse_row = runtime.apply_text_udf(
        "text", lambda block: Features.of(block).to_arrow(), SPARSE_ROW_SCHEMA
    )
    feature_table = (
        documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(ids_df), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .select("doc_id", sparse_row.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    id_to_index = {
        doc_id: index
        for index, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    index_pairs = sorted(
        (id_to_index[a], id_to_index[b])
        for a, b in pairs_df.collect()
        if {a, b} <= id_to_index.keys()
    )
    if not index_pairs:
        return Ranker()
    features = Features.from_arrow(feature_table["features"].combine_chunks())
    return Ranker.fit(features, *np.transpose(index_pairs), ridge)


@dataclass(frozen=True)
class StrengthQuantiles:
    """A histogram of strengths, with counts of all documents and of good and bad labels per bin.

    Strengths are clipped to within `MAX_STRENGTH` of 0 and binned at a width of 1/`STRENGTH_STEPS`,
    which bounds the size of the histogram regardless of the size of the corpus.
    """

    steps: np.ndarray
    documents: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(
        cls,
        strengths_df: DataFrame,
        labels_df: DataFrame | None = None,
        label_col: str = "quality",
    ) -> "StrengthQuantiles":
        """Build the histogram from all rows of `Ranker.strengths`. Only `best_share` needs labels."""
        clipped = F.greatest(
            F.least("strength", F.lit(MAX_STRENGTH)), F.lit(-MAX_STRENGTH)
        )
        binned_df = strengths_df.select(
            "doc_id", F.floor(clipped * STRENGTH_STEPS).alias("step")
        )
        if labels_df is None:
            binned_df = binned_df.withColumn("good", F.lit(None).cast("boolean"))
        else:
            binned_df = binned_df.join(
                _verdicts(labels_df, label_col), "doc_id", "left"
            )
        is_good = F.col("good")
        counts_df = binned_df.groupBy("step").agg(
            F.count("*"), F.count_if(is_good), F.count_if(~is_good)
        )
        return cls(
            *(
                column.to_numpy()
                for column in counts_df.toArrow().sort_by("step").columns
            )
        )

    def quantile(self, fraction: float) -> float:
        """Return the strength threshold with as close as possible to `fraction` of documents below.

        The threshold lies midway between two non-empty bins, so tied documents are never split.
        """
        if not len(self.steps):
            return 0.0
        cum_counts = arrays.lengths_to_offsets(self.documents)
        index = np.abs(cum_counts - fraction * cum_counts[-1]).argmin()
        padded_bins = np.r_[
            self.steps[0] - STRENGTH_STEPS, self.steps, self.steps[-1] + STRENGTH_STEPS
        ]
        return float(padded_bins[index] + 1 + padded_bins[index + 1]) / (
            2 * STRENGTH_STEPS
        )

    def best_share(self) -> float:
        """Return the rejection rate that misclassifies the fewest labels, or 0 if none are bad."""
        if not self.bad.any():
            return 0.0
        errors = arrays.lengths_to_offsets(self.good) - arrays.lengths_to_offsets(
            self.bad
        )
        best_indices = np.flatnonzero(errors == errors.min())
        cum_counts = arrays.lengths_to_offsets(self.documents)
        return float(cum_counts[best_indices[len(best_indices) // 2]] / cum_counts[-1])


def score_documents(
    strengths_df: DataFrame, threshold: float, pass_score: float = 0.5
) -> DataFrame:
    """Add `score` and `predicted` columns to the output of `Ranker.strengths`.

    `score` is the probability of being preferred to a fixed baseline, chosen so that a document of
    strength `threshold` scores `pass_score`. `predicted` is 1 if `score >= pass_score`, else 0.
    """
    logit = F.col("strength") - threshold + math.log(pass_score / (1 - pass_score))
    scored_df = strengths_df.withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored_df.withColumn("predicted", (F.col("score") >= pass_score).cast("int"))
