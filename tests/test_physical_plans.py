"""Tests for predicate pushdown, column pruning and shuffles in plans that read the largest table."""

import re

import pytest

from tallybook.operators import loads, quality, search
from tallybook.operators.rules import RuleSet
from tallybook.plans import quality as quality_plans
from tallybook.schemas import LANDED_ROW
from tallybook.scratch import materialize
from tallybook.sources.dataset import Dataset
from tests.frames import NOW


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_shuffles_above_scan(plan: str, table: str) -> list[str]:
    """Return the Exchange nodes between the scan of `table` and the root of a formatted plan."""
    (scan_id,) = re.findall(
        rf"\((\d+)\) Scan .*\n(?:.+\n)*?Location: .*{table}.parquet", plan
    )
    tree_lines, ancestors, indent = plan.partition("\n\n")[0].splitlines(), [], None
    for line in reversed(tree_lines):
        depth = re.search(r"[\w=*]", line).start()
        if line.endswith(f"({scan_id})") or indent is not None and depth < indent:
            ancestors, indent = [*ancestors, line[depth:]], depth
    return [node for node in ancestors if node.startswith("Exchange")]


def test_validation_scans_once_without_shuffle_and_prunes_notes_column(data, explained):
    plan = explained(
        RuleSet(data.read("quality_rules"), NOW).findings(data.read("landed_rows"))
    )
    assert find_shuffles_above_scan(plan, "landed_rows") == [] and "nota" not in plan


def test_quality_cycle_does_not_shuffle_landed_rows_for_few_corrections(
    data, explained
):
    landed_df = data.read("landed_rows")
    rule_set = RuleSet(data.read("quality_rules"), NOW)
    plan = explained(
        quality.correct_and_triage(landed_df, rule_set, data.read("incidents"))
    )
    assert find_shuffles_above_scan(plan, "landed_rows") == []
    assert (
        find_shuffles_above_scan(explained(landed_df.distinct()), "landed_rows") != []
    )


@pytest.fixture
def executed(spark, explained, monkeypatch):
    """Capture the physical plan of every DataFrame written or fetched during the test."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df, *args):
            plans.append(explained(df))
            return action(df, *args)

        return wrapper

    for name in ("collect", "count", "isEmpty", "toArrow", "toLocalIterator"):
        monkeypatch.setattr(
            dataframe_cls, name, capture_plan(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    return plans


@pytest.mark.parametrize(
    "job", [quality_plans.quality_cycle, quality_plans.corrections_apply]
)
def test_job_runs_one_full_scan_and_one_key_only_scan(
    spark, awkward_dir, as_if_large, executed, job
):
    job(spark, awkward_dir).collect()
    plans = "".join(executed)
    read_schemas = re.findall(
        r"landed_rows.parquet]\n(?:Pushed.*\n)?ReadSchema: (.*)", plans
    )
    assert sorted(schema.count(":") for schema in read_schemas) == [2, len(LANDED_ROW)]
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plans)


def test_purge_pushes_down_filter_excluding_first_loads(data, explained):
    landed_df = data.read("landed_rows")
    latest_df = loads.filter_to_latest_loads(
        landed_df, materialize(loads.find_reloaded_tables(landed_df))
    )
    assert re.search(
        r"landed_rows.parquet]\nPushedFilters: .*GreaterThan\(load_no,1\)",
        explained(latest_df),
    )


def test_search_pushes_down_equality_filters(data, explained):
    filtered_df = data.read("incidents").where(
        search.incident_filter("rfc", severidad="ALTA")
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(severidad,ALTA\)", explained(filtered_df)
    )
