"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

A page is modeled as a linear chain of blocks, each labelled as main text or boilerplate. The CRF
combines each block's ancestor and text features with the tendency of adjacent blocks to share a
label, and Viterbi decoding labels the whole chain jointly.
"""

from collections.abc import Iterator
from itertools import batched, compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import arrays, runtime
from tallybook.llm.crf import Crf
from tallybook.llm.html_blocks import Page
from tallybook.llm.html_features import (
    FEATURE_BITS,
    extract_block_features,
    pack,
    unpack_features,
)
from tallybook.llm.html_layouts import SyntheticPage
from tallybook.llm.texts import TextBlock

BLOCK_SEPARATOR = "\n\n"
BLOCKS_PER_CHAIN = 64
CHAINS_ARROW_TYPE = pa.list_(
    pa.struct([("features", pa.binary()), ("labels", pa.list_(pa.bool_()))])
)


def _parse_pages(html_batch: TextBlock) -> Iterator[Page]:
    return (Page(html.decode("utf-8-sig")) for html in html_batch)


def _join_selected_blocks(page: Page, labels: list[bool]) -> str:
    return BLOCK_SEPARATOR.join([block.text for block in compress(page.blocks, labels)])


def generate_synthetic_pages(spark: SparkSession, count: int = 600) -> DataFrame:
    """Generate `(html, main_text)` rows of synthetic pages in common layouts; see `html_layouts`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [SyntheticPage(seed) for seed in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_pylist(
                [{"html": page.html, "main_text": page.main_text} for page in pages]
            )

    return runtime.map_batches(
        spark.range(count), generate_batches, "html string, main_text string"
    )


def label_by_markup(
    pages: DataFrame, max_pages: int = 300, html_col: str = "html"
) -> DataFrame:
    """Derive `(html, main_text)` training rows from the markup of up to `max_pages` sampled pages.

    Only pages with exactly one `<article>` are kept. Its text is used as the main text, excluding
    blocks flagged as boilerplate by the "set apart" feature.
    """

    def extract_article_text(page: Page) -> str | None:
        if sum(element.tag == "article" for element in page.elements) != 1:
            return None
        mask = FEATURE_BITS["in article"] | FEATURE_BITS["set apart"]
        return _join_selected_blocks(
            page,
            [
                bits & mask == FEATURE_BITS["in article"]
                for bits in extract_block_features(page)
            ],
        )

    def label_batch(html_batch: TextBlock) -> pa.Array:
        return pa.array(
            map(extract_article_text, _parse_pages(html_batch)), pa.string()
        )

    sample = runtime.hash_sample(
        pages.select(runtime.to_valid_text(html_col).alias("html")), max_pages
    )
    labelled_df = sample.withColumn(
        "main_text", runtime.apply_text_udf("html", label_batch, "string")
    )
    return runtime.stored(labelled_df).where("main_text != ''")


def fit_extractor(
    labelled_df: DataFrame, max_chains: int = 4000, l2: float = 0.3
) -> Crf:
    """Train a CRF on `(html, main_text)` rows, where blank lines separate the `main_text` blocks.

    Pages are split into chains of `BLOCKS_PER_CHAIN` blocks, and at most `max_chains` chains are
    sampled by hash. Rows with a null in either column are dropped. With no training rows, the
    model labels every block as boilerplate.
    """

    def build_page_chains(page: Page, main_text: str) -> list[tuple[bytes, list[bool]]]:
        main_blocks = {
            " ".join(text.split()) for text in main_text.split(BLOCK_SEPARATOR)
        }
        labels = batched(
            (block.text in main_blocks for block in page.blocks), BLOCKS_PER_CHAIN
        )
        return list(
            zip(
                map(pack, batched(extract_block_features(page), BLOCKS_PER_CHAIN)),
                labels,
            )
        )

    def build_chains(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                build_page_chains,
                _parse_pages(TextBlock.of(htmls)),
                main_texts.to_pylist(),
            ),
            CHAINS_ARROW_TYPE,
        )

    runtime.ship_library(labelled_df.sparkSession)
    chains_udf = F.arrow_udf(
        build_chains, "array<struct<features: binary, labels: array<boolean>>>"
    )
    non_null_df = labelled_df.select("html", "main_text").dropna()
    chains_df = non_null_df.select(
        F.inline(
            chains_udf(
                runtime.to_valid_text("html"), runtime.to_valid_text("main_text")
            )
        )
    )
    sample = runtime.hash_sample(runtime.stored(chains_df), max_chains).toArrow()
    features = unpack_features(TextBlock.of(sample["features"].combine_chunks()).data)
    return Crf.fit(
        features, *arrays.from_list_array(sample["labels"].combine_chunks()), l2
    )


def with_main_text(
    pages: DataFrame, extractor: Crf, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with the main-text blocks in page order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Pages are parsed
    in full, regardless of length or malformed markup. Null input, or a page with no main text,
    yields an empty string. Rows are processed independently with no shuffle, so duplicate rows
    are preserved.
    """

    def extract_batch(html_batch: TextBlock) -> pa.Array:
        predictions = (
            (p, extractor.decode(unpack_features(pack(extract_block_features(p)))))
            for p in _parse_pages(html_batch)
        )
        return pa.array(
            [_join_selected_blocks(page, labels) for page, labels in predictions],
            pa.string(),
        )

    return pages.withColumn(
        "text", runtime.apply_text_udf(html_col, extract_batch, "string")
    )
