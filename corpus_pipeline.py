"""Convert raw documents into cleaned, deduplicated and decontaminated token ids.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallybook.llm import stages
from tallybook.llm.queries import read_table
from tallybook.llm.runtime import stored
from tallybook.session import build_session

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("near_dedup", stages.keep_one_of_each_copy),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_benchmark_quotes),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every pipeline stage on the `documents` table in `data_dir`.

    Each stage's output is written as Parquet to the checkpoint directory and read by the next.
    """
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
