"""Predefined queries, each a function of `(spark, data_dir)` over full tables.

`data_dir` contains `<name>.parquet` for `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality), `benchmark` (item_id, text) and `pages` (page_id, url, html). Tokenizer files are
loaded from `$TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import extraction, language, quality
from tallybook.llm.bpe import ByteBpe, with_token_ids
from tallybook.llm.decontamination import with_benchmark_matches
from tallybook.llm.minhash import MinHashConfig, cluster_near_duplicates
from tallybook.llm.substrings import remove_repeated_passages
from tallybook.llm.token_counts import with_token_counts

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
QUALITY_PASS_SCORE = 0.3
NEAR_DUPLICATE_CONFIG = MinHashConfig(shingle_words=3, percent=85)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test if the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic and markup-labelled pages."""
    pages = read_table(spark, data_dir, "pages")
    train_df = extraction.generate_synthetic_pages(spark).union(
        extraction.label_by_markup(pages)
    )
    extracted_df = extraction.with_main_text(pages, extraction.fit_extractor(train_df))
    n_chars = F.length("text").cast("long")
    return extracted_df.select("page_id", "url", "text", n_chars.alias("n_chars"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return with_token_ids(documents, ByteBpe.load(TOKENIZER_FILE), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    documents = read_table(spark, data_dir, "documents")
    return with_token_counts(documents, ByteBpe.load(TOKENIZER_FILE)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on the labels of four of five folds."""
    is_held_out = in_fold(0, 5)
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    documents = read_table(spark, data_dir, "documents")
    ranker = quality.fit_ranker(
        documents, quality.preferences_from_labels(train_labels)
    )
    strengths = ranker.strengths(documents)
    quantiles = quality.StrengthQuantiles.of(strengths, train_labels)
    threshold = quantiles.quantile(quantiles.best_share())
    scores = quality.score_documents(strengths, threshold, QUALITY_PASS_SCORE)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    model = language.fit_language_model(documents.where(~is_held_out))
    predictions = language.with_language(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return with_benchmark_matches(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in an earlier document, and report the removed spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = remove_repeated_passages(documents)
    return deduplicated_df.withColumn("has_repeats", F.size("removed_spans") > 0)
