"""Tests for temporary config overrides on the caller's Spark session."""

import pytest

from tallybook.session import session_settings


@pytest.mark.parametrize(
    "key", ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]
)
@pytest.mark.parametrize("later_value", ["31", "37"])
def test_overlapping_overrides_restore_original_config(spark, key, later_value):
    original_value = spark.conf.get(key, None)
    first_override = session_settings(spark, {key: "31"})
    first_override.__enter__()
    with session_settings(spark, {key: later_value}):
        first_override.__exit__(None, None, None)
        assert spark.conf.get(key) == later_value
    assert spark.conf.get(key, None) == original_value
