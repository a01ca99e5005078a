"""Check each predefined query against its DuckDB reference SQL or its expected invariants."""

import importlib.util
import math
import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallybook import plans
from tallybook.plans import (
    indicators,
    indicators_sql,
    ledger,
    ledger_sql,
    loads,
    loads_sql,
    quality,
    quality_sql,
    registers,
    registers_sql,
    streams,
    streams_sql,
)
from tallybook.vocabulary import SEVERITIES
from tests.comparison import assert_matches_sql, fetch_arrow_table
from tests.frames import collect_by_key, collect_dicts

UNSCALABLE_NODES = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


def get_plans_with_reference_sql():
    """Yield a test case for each plan with a same-named statement in its sibling `_sql` module."""
    for module in pkgutil.iter_modules(plans.__path__, "tallybook.plans."):
        if importlib.util.find_spec(f"{module.name}_sql") is None:
            continue
        statements = vars(importlib.import_module(f"{module.name}_sql"))
        for name, plan in vars(importlib.import_module(module.name)).items():
            if (
                not name.startswith("_")
                and name.islower()
                and name.upper() in statements
            ):
                yield pytest.param(plan, statements[name.upper()], id=name)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Run the selected plans in a thread pool, since one plan on small tables leaves cores idle."""

    def run_plan(plan):
        result_df = plan(spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    selected_plans = [case["plan"] for case in cases]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            plan: pool.submit(run_plan, plan) for plan in dict.fromkeys(selected_plans)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("plan", "statement"), list(get_plans_with_reference_sql()))
def test_plan_matches_reference_sql(running, duck, plan, statement):
    result_table, physical_plan = running[plan].result()
    assert_matches_sql(result_table, duck, statement)
    assert not UNSCALABLE_NODES.search(physical_plan)


def test_html_rows_match_cell_columns(spark, data_dir, duck):
    report = ledger.report_html(spark, data_dir).toArrow()
    assert_matches_sql(report.drop_columns("row_html"), duck, ledger_sql.HTML_CELLS)
    for row in report.to_pylist():
        cells = [text for name, text in row.items() if name.endswith("_cell")]
        assert re.findall("<td[^>]*>(.*?)</td>", row["row_html"], re.DOTALL) == cells
        assert re.fullmatch(
            f"<tr[^>]*{row['row_color']}.*{row['diff_color']}.*</tr>",
            row["row_html"],
            re.DOTALL,
        )


def test_appended_comments_get_unique_ids(spark, data_dir, duck):
    comments_df = registers.comment_append(spark, data_dir)
    assert_matches_sql(
        comments_df.drop("id_comentario").toArrow(),
        duck,
        registers_sql.COMMENTS_WITHOUT_IDS,
    )
    for comment_id, comment in collect_by_key(comments_df, "id_comentario").items():
        assert (comment_id == comment["source_id"]) == (comment["origin"] == "stored")


def test_untracked_findings_get_unique_incident_keys(spark, data_dir, duck):
    groups_df = quality.findings_to_incidents(spark, data_dir)
    assert_matches_sql(
        groups_df.drop("new_incident").toArrow(), duck, quality_sql.FINDING_GROUPS
    )
    assert groups_df.where("is_new = (new_incident IS NULL)").isEmpty()
    existing_ids = fetch_arrow_table(duck, "SELECT id_bitacora FROM incidents")[
        "id_bitacora"
    ].to_pylist()
    assert (
        collect_by_key(groups_df.where("is_new"), "new_incident")
        .keys()
        .isdisjoint(existing_ids)
    )


def test_triaged_findings_get_scope_owner_and_description(spark, data_dir, duck):
    new_incidents = quality.findings_triage(spark, data_dir).toArrow()
    generated_cols = ["id_bitacora", "descripcion_error"]
    assert_matches_sql(
        new_incidents.drop_columns(generated_cols), duck, quality_sql.TRIAGED_FINDINGS
    )
    catalog = fetch_arrow_table(
        duck, "SELECT id_incidencia, nombre_funcion FROM quality_rules"
    ).to_pydict()
    check_by_rule_id = dict(zip(*catalog.values()))
    assert all(
        check_by_rule_id[r["id_incidencia"]] in r["descripcion_error"]
        for r in new_incidents.to_pylist()
    )
    assert len(new_incidents["id_bitacora"].unique()) == new_incidents.num_rows


def test_streamed_ledger_is_timestamped_by_arrival_time(spark, data_dir, duck):
    ledger_df = streams.reconcile_stream(spark, data_dir)
    assert_matches_sql(
        ledger_df.drop("run_id").toArrow(), duck, streams_sql.LEDGER_BY_ARRIVAL
    )


def test_distinct_estimates_are_within_five_percent(spark, data_dir, duck):
    exact = fetch_arrow_table(
        duck, f"FROM ({loads_sql.LANDED_DISTINCT_EXACT}) ORDER BY 1, 2"
    ).to_pylist()
    estimated = collect_dicts(
        loads.landed_distinct_approx(spark, data_dir).orderBy("is_total", "period")
    )
    for actual, expected in zip(estimated, exact, strict=True):
        approx_counts = {
            name: pytest.approx(expected[name], rel=0.05)
            for name in ("policies", "tax_ids")
        }
        assert actual == expected | approx_counts


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, duck):
    estimated = collect_by_key(
        indicators.attention_time_quantiles(spark, data_dir), "severidad"
    )
    groups = fetch_arrow_table(duck, indicators_sql.ATTENTION_DURATIONS).to_pylist()
    assert estimated.keys() == {group["severidad"] for group in groups}
    for group in groups:
        actual = estimated[group["severidad"]]
        durations = group["durations"]
        size = len(durations)
        assert actual["resolved"] == size
        for name, quantile in {
            "p50_days": 0.5,
            "p90_days": 0.9,
            "p99_days": 0.99,
        }.items():
            lower_bound = durations[max(math.floor((quantile - 0.005) * size), 1) - 1]
            upper_bound = durations[min(math.ceil((quantile + 0.005) * size), size) - 1]
            assert lower_bound - 1e-9 <= actual[name] <= upper_bound + 1e-9


def test_severity_model_scores_exactly_the_holdout_incidents(spark, data_dir, duck):
    suggestions_df = indicators.incident_severity_model(spark, data_dir)
    assert_matches_sql(
        suggestions_df.select("id_bitacora", "actual").toArrow(),
        duck,
        indicators_sql.UNSEEN_INCIDENTS,
    )
    rows = collect_dicts(suggestions_df)
    assert all(
        row["suggested"] in SEVERITIES and 0 <= row["confidence"] <= 1 for row in rows
    )
    training_row_count = fetch_arrow_table(duck, "FROM incidents").num_rows - len(rows)
    if training_row_count >= 1_000:
        is_correct = [
            row["suggested"] == row["actual"] for row in rows if row["actual"]
        ]
        assert sum(is_correct) / len(is_correct) >= 0.7
