"""Language identification by kernel ridge regression on a blended-spectrum string kernel.

The kernel counts the byte n-grams, of all lengths up to a maximum, that two passages have in
common, normalized to 1 for identical passages. A set of landmark passages spans the Nyström
approximation, in which a one-vs-rest ridge regression is fitted for each language.

Binary presence features saturate on long texts, which eventually contain every n-gram. Texts are
therefore scored in passages of bounded length, and the scores are averaged over the whole text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import arrays, runtime
from tallybook.llm.texts import TextBlock, make_normalization_table

UNDETERMINED = "und"
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, familiarity: double>"
LETTERS_ONLY_TABLE = make_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
PASSAGE_BATCH_SIZE = 32


@dataclass(frozen=True)
class SpectrumKernel:
    """Binary features for a passage's 1- to `max_gram`-grams, hashed into 2**`hash_bits` columns."""

    max_gram: int = 3
    hash_bits: int = 14
    passage_bytes: int = 2048

    def passages(self, block: TextBlock) -> tuple[TextBlock, np.ndarray]:
        """Split each text into equal-length passages and return them with per-text offsets."""
        counts = -(-block.lengths // self.passage_bytes)
        offsets = arrays.lengths_to_offsets(counts)
        text_ids = arrays.offsets_to_segment_ids(offsets)
        positions = arrays.concat_ranges(np.zeros_like(counts), counts)
        starts = (
            block.offsets[text_ids]
            + positions * block.lengths[text_ids] // counts[text_ids]
        )
        return TextBlock(block.data, np.append(starts, len(block.data))), offsets

    def presence(self, passages: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of binary feature rows, one per passage, with L2 normalization factors."""
        for batch in passages.split(len(passages.data), PASSAGE_BATCH_SIZE):
            # Pad with spaces to mark the outer word boundaries and stop n-grams spanning passages.
            normalized = TextBlock(batch.translated(LETTERS_ONLY_TABLE), batch.offsets)
            padded = TextBlock.of(
                [b" " + passage + b" " * self.max_gram for passage in normalized]
            )
            data = np.pad(padded.data, (0, self.max_gram)).astype(np.uint32)
            # N-grams that start in the trailing padding go to an extra row, which is dropped below.
            rows = np.column_stack(
                [np.arange(len(batch)), np.full(len(batch), len(batch))]
            )
            spans = np.column_stack(
                [batch.lengths + 1, np.full(len(batch), self.max_gram)]
            )
            row_starts = np.repeat(rows.ravel() << self.hash_bits, spans.ravel())

            present = np.zeros((len(batch) + 1) << self.hash_bits, bool)
            hashes = np.zeros(len(padded.data), np.uint32)
            for shift, multiplier in enumerate(
                arrays.random_odd_constants(self.max_gram, 6).astype(np.uint32)
            ):
                hashes += data[shift : shift + len(hashes)]
                hashes *= multiplier
                present[row_starts + (hashes >> 32 - self.hash_bits)] = True
            matrix = present.reshape(len(batch) + 1, -1)[:-1].astype(np.float32)
            yield matrix, np.vecdot(matrix, matrix)[:, None] ** -0.5

    def products(self, passages: TextBlock, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passages' L2-normalized feature rows by `matrix`."""
        batches = [
            (present @ matrix) * scale for present, scale in self.presence(passages)
        ]
        return np.concatenate([np.zeros((0, matrix.shape[1])), *batches])


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest language classifier with one ridge regression per language.

    A passage's outputs are its kernel values against the landmarks times the dual coefficients. The
    kernel is an inner product, so `weights` holds the precomputed landmarks times coefficients.
    """

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    def _classify(self, block: TextBlock) -> pa.Array:
        passages, offsets = self.kernel.passages(block)
        outputs = (
            self.kernel.products(passages, self.weights) * passages.lengths[:, None]
        )
        totals = np.zeros((len(block), len(self.languages)))
        np.add.at(totals, arrays.offsets_to_segment_ids(offsets), outputs)
        clipped_totals = np.maximum(totals, 1e-9)
        return arrays.to_struct_array(
            lang_pred=pa.array(self.languages).take(totals.argmax(axis=1)),
            score=np.round(clipped_totals.max(axis=1) / clipped_totals.sum(axis=1), 4),
            familiarity=np.round(
                totals.sum(axis=1) / np.maximum(block.lengths, 1), 4
            ).clip(0, 1),
        )

    def predict(self, text_col: str) -> Column:
        """Return a struct column of `lang_pred`, `score` and `familiarity`.

        `score` is the predicted language's fraction of all positive outputs. `familiarity` is the
        sum of the outputs. The targets of every training passage sum to 1, so it is near 1 for any
        mixture of known languages, lower for gibberish and near 0 for unseen scripts. Null texts
        and texts without letters get `und` with both values 0, as do all texts if the model has no
        languages.
        """
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0), F.lit(0)).cast(
            PREDICTION_SCHEMA
        )
        if not self.languages:
            return undetermined
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        prediction = runtime.apply_text_udf(
            text_col,
            lambda block: broadcast_model.value._classify(block),
            PREDICTION_SCHEMA,
        )
        return F.when(has_letter(text_col), prediction).otherwise(undetermined)


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a letter in any script, or false if it is null."""
    return F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False))


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    kernel: SpectrumKernel = SpectrumKernel(),
    max_passages: int = 4000,
    n_landmarks: int = 384,
    ridge: float = 0.05,
) -> LanguageModel:
    """Fit on a hash-based sample of at most `max_passages` passages, roughly balanced by language.

    Rows with a null language or no letters are excluded, and passages are deduplicated.
    """
    sample = _sample_passages(labelled_df, text_col, lang_col, kernel, max_passages)
    if not sample.num_rows:
        return LanguageModel(kernel, (), np.zeros((2**kernel.hash_bits, 0), np.float32))
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    passages = sample["passage"].combine_chunks()

    # Select landmarks round-robin across languages so that rare languages are represented.
    one_hot = labels[:, None] == np.arange(len(languages))
    rank_in_language = np.cumsum(one_hot, axis=0)[one_hot]
    landmark_passages = TextBlock.of(
        passages.take(np.argsort(rank_in_language, kind="stable")[:n_landmarks])
    )
    landmarks = np.concatenate(
        [present * scale for present, scale in kernel.presence(landmark_passages)]
    )

    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.products(landmark_passages, landmarks.T)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = kernel.products(TextBlock.of(passages), landmarks.T) @ whitening
    gram = features.T @ features + ridge * np.eye(features.shape[1])
    coefficients = whitening @ np.linalg.solve(gram, features.T @ one_hot)
    return LanguageModel(
        kernel, tuple(languages), landmarks.T @ coefficients.astype(np.float32)
    )


def _sample_passages(
    labelled_df: DataFrame,
    text_col: str,
    lang_col: str,
    kernel: SpectrumKernel,
    max_passages: int,
) -> pa.Table:
    texts_df = labelled_df.select(F.col(lang_col).cast("string"), text_col).toDF(
        "lang", "text"
    )
    texts_df = texts_df.where("lang IS NOT NULL")
    lang_counts_df = runtime.stored(
        texts_df.groupBy("lang").agg(F.count("*").alias("size"))
    )
    per_lang_quota = max_passages / max(1, lang_counts_df.count())
    uniform_hash = F.pmod(F.xxhash64("text", "lang"), F.lit(2**40)) / 2**40

    def split_passages(block: TextBlock) -> pa.Array:
        passages, offsets = kernel.passages(block)
        return arrays.to_list_array(passages.to_binaries().cast(pa.binary()), offsets)

    return (
        texts_df.join(lang_counts_df, "lang")
        .where(
            F.when(uniform_hash * F.col("size") < per_lang_quota, has_letter("text"))
        )
        .withColumn(
            "passage",
            F.explode(runtime.apply_text_udf("text", split_passages, "array<binary>")),
        )
        .select("lang", "passage")
        .distinct()
        .orderBy(F.xxhash64("passage"), "lang")
        .limit(max_passages)
        .toArrow()
    )


def with_language(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the fields of `LanguageModel.predict` as columns, computed from each row's full text."""
    return runtime.with_struct_fields(documents, model.predict(text_col))


def drop_unidentified_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
    min_familiarity: float = 0.4,
    high_familiarity: float = 0.8,
) -> DataFrame:
    """Keep only the rows written in the model's languages, leaving the schema unchanged.

    Texts with a familiarity of at least `high_familiarity` are kept, even if they mix languages or
    are too short to classify. Texts below `min_familiarity` are dropped regardless of the predicted
    language. In between, the top language must reach `min_score`. Null texts and texts without
    letters are always dropped, and a model with no languages drops only those.
    """
    if not model.languages:
        return documents.where(has_letter(text_col))
    prediction = model.predict(text_col)
    threshold = F.when(prediction["score"] >= min_score, min_familiarity).otherwise(
        high_familiarity
    )
    return documents.where(
        (prediction["score"] > 0) & (prediction["familiarity"] >= threshold)
    )
