"""Tests for SimHash fingerprints and permuted-table search against naive implementations."""

import math
import random

import numpy as np
import pytest

from tallybook.llm import arrays, groups, runtime, simhash
from tallybook.llm.texts import TextBlock
from tallybook.scratch import materialize
from tests.frames import collect_by_key, collect_dicts, create_df, collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long, key string, n_near string"


def to_signed_int64(bits: int) -> int:
    return int(np.uint64(bits).view(np.int64))


def distance(left: int, right: int) -> int:
    return ((left ^ right) & (2**64 - 1)).bit_count()


def voted(text: str | None) -> int:
    shingles = TextBlock.of([text]).words().shingles(2)
    totals = [0] * 64
    for shingle_hash, count in zip(
        arrays.mix64(shingles.hashes).tolist(), shingles.counts.tolist()
    ):
        weight = round(simhash.WEIGHT_SCALE * (1 + math.log(count)))
        for bit in range(64):
            totals[bit] += weight if shingle_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit in range(64) if totals[bit] > 0))


@pytest.fixture(scope="module")
def clustered():
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 4)) for n in range(150)
    ]
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


def test_fingerprints_match_reference_implementation(spark):
    text = random_text(3000, 1)
    texts = [
        text,
        text + " one more",
        random_text(3000, 2),
        text,
        "a b a b a b c",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, enumerate(texts)).withColumn(
        "bits", simhash.fingerprint("text")
    )
    fingerprints = {
        n: row["bits"] for n, row in collect_by_key(docs_df, "doc_id").items()
    }

    assert fingerprints == dict(enumerate(map(voted, texts)))
    assert (
        distance(fingerprints[0], fingerprints[1])
        <= 3
        < 16
        < distance(fingerprints[0], fingerprints[2])
    )
    assert fingerprints[texts.index(None)] == fingerprints[texts.index("")] == 0


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (4, 5), (0, 1)])
def test_search_returns_each_pair_within_radius_once(spark, clustered, radius, blocks):
    corpus_df = create_df(spark, FINGERPRINT_SCHEMA, enumerate([*clustered, None]))
    result_df = simhash.PermutedTables(radius, blocks).search(
        corpus_df.where("doc_id % 5 = 0"), corpus_df
    )
    pairs = {(a, b, distance(a, b)) for a in clustered[::5] for b in clustered}
    assert collect_sorted_tuples(result_df) == sorted(
        pair for pair in pairs if pair[2] <= radius
    )


def test_neighbours_match_brute_force_across_tiles(
    spark, clustered, monkeypatch, as_if_large
):
    monkeypatch.setattr(groups, "BLOCK_MEMBERS", 4)
    rows = [*enumerate(clustered), (0, clustered[0]), (None, 12345), (999, None)]
    result_df = simhash.PermutedTables().with_neighbours(
        create_df(spark, FINGERPRINT_SCHEMA, rows)
    )

    expected = [(None, 0, None)]
    for doc_id, bits in sorted(rows[:-2]):
        neighbour_ids = [
            other_id
            for other_id, other_bits in rows[:-2]
            if distance(bits, other_bits) <= 3
        ]
        expected.append((doc_id, len(neighbour_ids) - 1, min(neighbour_ids)))
    assert collect_sorted_tuples(result_df, "doc_id", "n_near", "first_near_id") == [
        *expected,
        (999, None, None),
    ]


def test_neighbour_search_avoids_broadcast_joins(spark, clustered, monkeypatch, capsys):
    def explain_final_plan(df):
        # AQE can switch to a broadcast join at runtime, so execute first to get the final plan.
        df.collect()
        df.explain()
        return df

    monkeypatch.setattr(
        runtime, "materialize", lambda df: materialize(explain_final_plan(df))
    )
    fingerprints_df = create_df(spark, FINGERPRINT_SCHEMA, enumerate(clustered))
    explain_final_plan(simhash.PermutedTables().with_neighbours(fingerprints_df))

    plans = capsys.readouterr().out
    assert "posexplode" in plans and "Join" in plans
    assert "Broadcast" not in plans


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, []).withColumn(
        "fingerprint", simhash.fingerprint("text")
    )
    assert collect_dicts(simhash.PermutedTables().with_neighbours(empty_df)) == []
