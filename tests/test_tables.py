"""Tests for table storage: atomic writes, partitions, upserts and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallybook.files import Folder
from tallybook.schemas import INT, TEXT, record
from tallybook.scratch import materialize, scratch_root, scratch_scope
from tallybook.sources.tables import KeyedTable, micro_batch_name
from tests.frames import create_df, collect_sorted_tuples

SCHEMA = record(part=TEXT, key=TEXT, value=INT)


def test_unwritten_table_is_empty_if_its_schema_is_known(store):
    assert collect_sorted_tuples(store.table("t", SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        store.table("t").read()


def test_partition_values_round_trip(spark, store):
    values = ["", "007", "7", "a/b=c", "100%41", "*", "{x}", "ñ +", "2023-01-01"]
    rows = sorted((value, "k", 1) for value in values)
    table = store.table("t", partition_by=["part"])
    table.overwrite(create_df(spark, SCHEMA, rows))
    assert table.partitions() == set(values)
    assert collect_sorted_tuples(table.read()) == rows
    assert collect_sorted_tuples(table.read(["007", "absent"])) == [("007", "k", 1)]


def test_overwrite_partitions_replaces_only_written_and_listed_partitions(spark, store):
    table = store.table("t", SCHEMA, ["part"])
    table.overwrite(
        create_df(spark, SCHEMA, [("a", "k", 1), ("b", "k", 1), ("c", "k", 1)])
    )
    snapshot_df, (unchanged_path, *replaced_paths) = table.read(), table.paths()
    table.overwrite_partitions(create_df(spark, SCHEMA, [("b", "k", 2)]), ["c"])
    assert collect_sorted_tuples(table.read()) == [("a", "k", 1), ("b", "k", 2)]
    assert table.paths(["a"]) == [unchanged_path]
    assert table.superseded_paths() == replaced_paths
    assert snapshot_df.count() == 3


def test_partition_columns_are_required_for_writes_but_not_reads(spark, store):
    df = create_df(spark, SCHEMA, [("", "k", 1)])
    store.table("t", partition_by=["part"]).overwrite(df)
    assert collect_sorted_tuples(store.table("t").read()) == [("", "k", 1)]
    with pytest.raises(ValueError, match="partitioned by"):
        store.table("t").append(df)


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, store):
    table = store.table("t", SCHEMA)
    table.overwrite(create_df(spark, SCHEMA, [("a", "k", 1)]))
    with pytest.raises(Exception, match="lost the cluster"):
        failing_col = F.raise_error("lost the cluster").cast("int")
        table.overwrite(table.read().withColumn("value", failing_col), batch="second")
    assert collect_sorted_tuples(table.read()) == [("a", "k", 1)]
    assert not table.has_batch("second")

    table.overwrite(table.read().withColumn("value", F.lit(2)), batch="second")
    assert collect_sorted_tuples(table.read()) == [("a", "k", 2)]
    assert table.has_batch("second")
    assert len(table.superseded_paths()) == 2
    assert set(table.superseded_paths()).isdisjoint(table.paths())


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "año")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "otro")
    assert folder.read_text("note") == "año"


def test_keyed_table_returns_latest_row_per_key_across_compactions(spark, store):
    table = KeyedTable(spark, store.path("t"), ["key"], SCHEMA, max_deltas=2)
    expected = {}
    for value, keys in enumerate(["abc", "b", "bd", "", "a", "ae"]):
        table.upsert(
            create_df(spark, SCHEMA, [("p", key, value) for key in keys]),
            f"batch-{value}",
        )
        expected |= dict.fromkeys(keys, value)
        assert collect_sorted_tuples(table.read(), "key", "value") == sorted(
            expected.items()
        )
        assert len(table.paths()) <= 3
    assert table.has_batch("batch-0")


def test_repeated_quarantine_batch_replaces_its_rows(spark, store):
    store.quarantine("q", create_df(spark, SCHEMA, [("a", "k", 1)]), "first")
    store.quarantine("q", create_df(spark, SCHEMA, [("a", "k", 2)]), "second")
    store.quarantine("q", create_df(spark, SCHEMA, [("a", "k", 3)]), "second")
    assert collect_sorted_tuples(store.quarantined("q"), "batch", "value") == [
        ("first", 1),
        ("second", 3),
    ]
    store.quarantine("q", create_df(spark, SCHEMA, []), "first")
    assert collect_sorted_tuples(store.quarantined("q"), "batch", "value") == [
        ("second", 3)
    ]


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    root = str(Path(scratch_root(spark).removeprefix("file:")))
    assert files and all(root in file for file in files)


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        files = materialize(outer_df).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_commit_size_does_not_grow_with_micro_batch_count(spark, store):
    table = store.table("t", SCHEMA)
    empty_df = create_df(spark, SCHEMA, [])
    for batch_id in range(5):
        table.overwrite(empty_df, micro_batch_name("calls", batch_id))
        store.quarantine("q", empty_df, micro_batch_name("calls", batch_id))

    assert (
        len(
            {
                file.stat().st_size
                for file in Path(store.path("t/commits")).glob("*.json")
            }
        )
        == 1
    )
    assert len(list(Path(store.path("quarantine/q/commits")).glob("*.json"))) == 1
    committed = [
        table.has_batch(micro_batch_name("calls", batch_id)) for batch_id in (0, 4, 5)
    ]
    assert committed == [True, True, False] and not table.has_batch(
        micro_batch_name("other", 0)
    )
