"""Pipeline stages from raw documents to token ids, each a function of `(spark, docs, data_dir)`.

Every stage except `tokenize` preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.bpe import ByteBpe, with_token_ids
from tallybook.llm.decontamination import drop_contaminated
from tallybook.llm.language import drop_unidentified_languages, fit_language_model
from tallybook.llm.minhash import drop_near_duplicates
from tallybook.llm.queries import TOKENIZER_FILE, read_table
from tallybook.llm.substrings import remove_repeated_passages


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on the `lang` labels and drop texts in no known language.

    Drops null and empty texts, texts without letters, gibberish and unknown scripts. A null `lang`
    or a mix of known languages does not cause a row to be dropped.
    """
    return drop_unidentified_languages(docs, fit_language_model(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near duplicates and duplicate rows, keeping one row with the smallest id per cluster.

    Texts without words are never treated as duplicates. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document and update `n_chars` for modified texts.

    Documents reduced to only whitespace are dropped. Unmodified rows pass through as is.
    """
    other_cols = F.struct(
        *[docs[f"`{name}`"] for name in docs.columns if name != "text"]
    )
    deduplicated_df = remove_repeated_passages(
        docs.select("doc_id", "text", other_cols.alias("others"))
    )
    is_modified = F.col("n_removed_bytes") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("others.n_chars"))
    # Drop rows with a generator instead of a filter, so Spark does not rewrite each text twice.
    row = F.col("others").withField("n_chars", n_chars).withField("text", F.col("text"))
    retained_rows = F.when(~is_modified | F.col("text").rlike(r"\S"), F.array(row))
    return deduplicated_df.select(F.inline(retained_rows)).select(
        *[f"`{name}`" for name in docs.columns]
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated by the `benchmark` table in `data_dir`. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips`.

    `round_trips` is true if the ids decode to the original text. Null is treated as empty text.
    """
    encoded_df = with_token_ids(docs, ByteBpe.load(TOKENIZER_FILE), decode=True)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.withColumn("round_trips", round_trips).drop("text", "decoded")
