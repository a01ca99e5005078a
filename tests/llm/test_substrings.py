"""Tests for content-defined chunking and repeated passage removal."""

import pytest

from tallybook.llm.substrings import (
    GEAR_TABLE,
    ChunkingConfig,
    gear_hashes,
    remove_repeated_passages,
)
from tallybook.llm.texts import TextBlock
from tests.frames import collect_dicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_passthrough_columns,
    random_text,
)


def test_gear_hashes_match_reference_rolling_hash():
    block = TextBlock.of([*EDGE_CASE_TEXTS, random_text(30, 1), ""])
    expected = []
    for text in block:
        rolling_hash = 0
        for byte in text:
            rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
            expected.append(rolling_hash)
    assert gear_hashes(block).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    first = random_text(500, 1)
    second = random_text(500, 2)
    block = TextBlock.of([f"{first} {second}", f"x {first} something new {second}"])
    original, shifted = map(set, ChunkingConfig().digests(block).to_pylist())
    assert len(original) > 100 and len(original - shifted) <= 8


def test_chunks_are_independent_of_batching():
    texts = [random_text(count, count) for count in (24, 3, 60, 25)]
    unbatched = [
        ChunkingConfig().digests(TextBlock.of([text])).to_pylist()[0] for text in texts
    ]
    assert ChunkingConfig().digests(TextBlock.of(texts)).to_pylist() == unbatched


def test_removes_repeated_passages_and_preserves_other_text(spark, as_if_large):
    passages = [random_text(51, 5000 + n) for n in range(150)]
    passages += ["".join(chr(0x4E00 + n * 37 % 999) for n in range(60))]
    phrase = random_text(20, 9)
    texts = [
        f"{random_text(1 + n % 40, 2 * n + 10)} {passage}\n{random_text(30, 2 * n + 11)} {phrase}"
        for n, passage in enumerate(passages * 2)
    ]
    rows = collect_dicts(remove_repeated_passages(documents(spark, enumerate(texts))))

    assert len(rows) == len(texts) and preserves_passthrough_columns(rows)
    for row in rows:
        original = texts[row["doc_id"]].encode()
        if row["doc_id"] < len(passages):
            assert (row["text"].encode(), row["removed_spans"]) == (original, [])
            continue
        [(start, end)] = [span.values() for span in row["removed_spans"]]
        assert original[start:end] in passages[row["doc_id"] - len(passages)].encode()
        assert row["text"].encode() == original[:start] + original[end:]
        assert row["n_removed_bytes"] == end - start
    assert sum(row["n_removed_bytes"] for row in rows) > 0.8 * len(
        "".join(passages).encode()
    )


def test_handles_edge_case_texts_and_duplicate_or_null_ids(spark):
    long_text = random_text(100_000, 1)
    short_text = random_text(60, 2)
    null_id_text = random_text(60, 3)
    cases = [
        *((50 + n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)),
        *[(1, long_text, long_text)] * 2,
        (2, long_text, ""),
        (2, f"{short_text} {short_text}", f"{short_text} {short_text}"),
        (None, long_text, ""),
        *[(None, null_id_text, null_id_text)] * 2,
    ]
    rows = collect_dicts(
        remove_repeated_passages(documents(spark, [case[:2] for case in cases]))
    )
    actual = [(row["doc_id"], row["text"]) for row in rows]
    assert sorted(actual, key=repr) == sorted([case[::2] for case in cases], key=repr)


def test_rejects_min_chunk_size_above_max():
    with pytest.raises(ValueError):
        ChunkingConfig(min_chunk_words=12, max_chunk_words=10)
