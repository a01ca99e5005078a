"""Tests for joins and ordering on skewed data, where one key holds most of the rows."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallybook.operators import forest
from tallybook.operators.joins import salted_lookup_join
from tallybook.operators.ordering import SLICE_COL, OrderedGroups, with_position
from tallybook.scratch import materialize
from tests.frames import create_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed_rows(spark):
    """Return rows where half share one hot key, a quarter have null keys and the rest are unique."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id)
    return spark.range(40_000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, skewed_rows, how):
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    assert collect_sorted_tuples(
        salted_lookup_join(skewed_rows, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(skewed_rows.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed_rows, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    joined_df = salted_lookup_join(
        skewed_rows, spark.range(100).select(F.col("id").alias("key"), "id"), ["key"]
    )
    partition_sizes = collect_sorted_tuples(
        joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.max("id")
        ),
        "n",
    )
    assert sum(size for (size,) in partition_sizes) == 40_000
    assert max(size for (size,) in partition_sizes) < 40_000 / 4


def test_salted_join_handles_narrower_lookup_key_type(spark, skewed_rows):
    lookup_df = spark.range(0, 40_000, 49).select(
        F.col("id").cast("int").alias("key"), "id"
    )
    expected_df = skewed_rows.join(lookup_df, "key", "left")
    assert collect_sorted_tuples(
        salted_lookup_join(skewed_rows, lookup_df, ["key"])
    ) == collect_sorted_tuples(expected_df)


def test_hot_parent_key_triggers_aqe_skew_join(spark, configure, monkeypatch, capsys):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )

    def run_and_explain(df):
        df.collect()
        df.explain()
        return materialize(df)

    monkeypatch.setattr(forest, "materialize", run_and_explain)
    nodes_df = spark.range(5_000).selectExpr(
        "string(id) AS key", "IF(id > 0, '0', NULL) AS parent"
    )
    forest.Forest.resolve(nodes_df, "key", "parent")
    assert "skew=true" in capsys.readouterr().out


@pytest.fixture
def ordered_rows():
    choice = random.Random(7).choice
    return [
        (choice(["hot"] * 9 + [None, "a", "z"]), turn, choice([None, "x", "y"]))
        for turn in range(300)
    ]


def group_rows_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_row_number_lag_and_lead_cross_slice_boundaries(spark, ordered_rows, configure):
    configure({"spark.sql.shuffle.partitions": "9"})
    df = create_df(spark, "key string, turn int, value string", ordered_rows)
    groups = OrderedGroups.of(df, ["key"], ["turn"])
    assert groups.sliced.where("key = 'hot'").select(SLICE_COL).distinct().count() > 5

    # Filtering out this range leaves entire slices empty in the middle of the hot group.
    result_df = (
        groups.where(~F.col("turn").between(60, 220))
        .with_position("pos")
        .with_previous("before", "turn", "value")
        .with_next("after", "turn")
        .rows.selectExpr(
            "key", "pos", "turn", "before.turn AS b", "before.value", "after.turn AS a"
        )
    )
    null_row = (None, None, None)
    expected = [
        (row[0], index + 1, row[1], prev_row[1], prev_row[2], next_row[1])
        for group in group_rows_by_key(
            row for row in ordered_rows if not 60 <= row[1] <= 220
        )
        for index, (prev_row, row, next_row) in enumerate(
            zip([null_row, *group], group, [*group[1:], null_row])
        )
    ]
    assert collect_sorted_tuples(result_df) == expected


def test_with_position_numbers_rows_globally_without_group_keys(spark):
    numbered_df = with_position(spark.range(5_000).repartition(7), [], ["id"])
    assert collect_sorted_tuples(numbered_df) == [
        (row_id, row_id + 1) for row_id in range(5_000)
    ]
