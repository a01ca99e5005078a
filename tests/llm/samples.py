"""Synthetic test texts: random words and edge-case strings."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "word",
    "Two  Words",
    "it's they'll I'M 'tis ''s 'll'd",
    "a \n\n  b  c　d\r\n",
    "<|endoftext|>x <|endoftext|> <|endoftext",
    "naïve é 日本語のテキスト 😀👍🏽 ٣٤ ½",
    "nul\x00byte \x1c\x85 ﻿�",
    "12345 ... !!! $$$",
    "a" * 3000,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "value",
    "id",
    "group",
    "row",
    "_key",
    "_fields",
    "_found",
    "a.b",
)


def random_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate a reproducible sequence of random words that differs from seed to seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    """Return the output of `random_words` joined with spaces."""
    return " ".join(random_words(count, seed))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame, adding each of `COLLIDING_COLUMNS` set to its own name."""
    passthrough_columns = {name: F.lit(name) for name in COLLIDING_COLUMNS}
    return create_df(spark, "doc_id long, text string", rows).withColumns(
        passthrough_columns
    )


def preserves_passthrough_columns(rows: list[dict]) -> bool:
    """Return whether the `COLLIDING_COLUMNS` values are unchanged in every row."""
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
