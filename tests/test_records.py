"""Tests for searching, ordering and summarizing register records against hand-computed results."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallybook.functions.text import split_tags
from tallybook.jobs import insights
from tallybook.operators import comments, incidents, loads, requests, search, users
from tallybook.schemas import COMMENT, INCIDENT, REQUEST, RULE, USER
from tests.frames import NOW, collect_dicts, create_df, collect_sorted_tuples


def test_search_matches_across_fields_but_filter_does_not(spark):
    incidents_df = create_df(
        spark,
        INCIDENT,
        [{"id_bitacora": "I", "poliza_id_nk": "P-7", "descripcion_error": "Late FEE"}],
    )
    searches = {
        "spanning search": search.incident_search("7 late"),
        "spanning filter": search.incident_filter("7 late"),
        "no wildcards": search.incident_filter("l_te%"),
        "any case": search.incident_filter("fee"),
        "no conditions": search.incident_filter("", policy=None, status=""),
    }
    assert collect_sorted_tuples(
        search.run_searches(incidents_df, searches), "search_name"
    ) == [
        ("any case",),
        ("no conditions",),
        ("spanning search",),
    ]


def test_scope_filters_can_match_different_responsibilities(spark):
    responsibilities = [
        {"linea_negocio": "Personas", "ramo": "VIDA"},
        {"linea_negocio": "Autos", "ramo": "AUTOS"},
    ]
    users_df = create_df(
        spark,
        USER,
        [
            {"id_usuario": "a", "responsabilidades": responsibilities},
            {"id_usuario": "b"},
        ],
    )
    assert collect_sorted_tuples(
        users_df.where(search.user_filter(linea_negocio="Personas", ramo="AUTOS")),
        "id_usuario",
    ) == [("a",)]


def test_rule_search_uses_stored_status_and_filter_uses_derived_status(spark):
    rules_df = create_df(
        spark, RULE, [{"id_incidencia": "R", "status": "activo", "activo": True}]
    )
    searches = {
        "stored": search.rule_search(status="ACTIVO"),
        "unknown status": search.rule_search(status="TODOS"),
        "shown": search.rule_filter("severidad", shown_status="ACTIVO"),
    }
    assert collect_sorted_tuples(search.count_matches(rules_df, searches)) == [
        ("shown", 1, 1),
        ("stored", 0, 1),
        ("unknown status", 1, 1),
    ]


def test_age_in_days_truncates_toward_zero(spark):
    expected_days_by_hours = {13: 0, 49: 2, -36: -1, None: 0}
    rows = [
        {
            "id_bitacora": str(hours),
            "fec_deteccion": hours and NOW - timedelta(hours=hours),
        }
        for hours in expected_days_by_hours
    ]
    ages_df = create_df(spark, INCIDENT, rows).select(
        "id_bitacora", incidents.age_in_days(NOW)
    )
    assert dict(collect_sorted_tuples(ages_df)) == {
        str(hours): days for hours, days in expected_days_by_hours.items()
    }


def test_split_tags_preserves_order_case_and_duplicates(spark):
    raw_tags = F.lit("#a, ,\N{NO-BREAK SPACE}#B c\t,#a,")
    assert collect_sorted_tuples(spark.range(1).select(split_tags(raw_tags))) == [
        (["#a", "#B c", "#a"],)
    ]


def test_comment_threads_filter_by_request_and_sort_null_dates_first(spark):
    comments_df = create_df(
        spark, COMMENT, [("a", "P", "u", "", NOW), ("b", "P"), ("c", "Q")]
    )
    assert collect_sorted_tuples(
        comments.build_comment_threads(
            comments_df, create_df(spark, REQUEST, [("P",)])
        ),
        "pos",
        "id_comentario",
    ) == [(1, "b"), (2, "a")]


def test_user_with_overlapping_responsibilities_counts_as_one_candidate(spark):
    def make_user(user_id, *subbranch_product_pairs):
        responsibilities = [
            {
                "linea_negocio": "L",
                "ramo": "R",
                "subramo": subbranch,
                "cve_producto": product,
            }
            for subbranch, product in subbranch_product_pairs
        ]
        return {
            "id_usuario": user_id,
            "activo": True,
            "responsabilidades": responsibilities,
        }

    def make_incident(subbranch, product):
        scope = {
            "linea_negocio": "L",
            "ramo": "R",
            "sub_ramo": subbranch,
            "cve_producto": product,
        }
        return {
            "id_bitacora": f"{subbranch}/{product}",
            "activo": True,
            "status": "DETECTADA",
        } | scope

    user_rows = [
        make_user("broad", ("", None), ("s", "")),
        make_user("crossed", ("s", ""), ("", "p"), ("s", "p"), ("s", "p")),
    ]
    incident_rows = [
        make_incident("s", "p"),
        make_incident("s", "q"),
        make_incident("t", "p"),
        make_incident("t", "q"),
    ]
    assert collect_sorted_tuples(
        incidents.propose_owners(
            create_df(spark, INCIDENT, incident_rows), create_df(spark, USER, user_rows)
        )
    ) == [
        ("s/p", 2, "crossed"),
        ("s/q", 2, "broad"),
        ("t/p", 2, "crossed"),
        ("t/q", 1, "broad"),
    ]


@pytest.fixture
def forest(spark):
    def make_request(request_id, parent_id, start_day=None, end_day=None, branch=None):
        dates = [day and date(2024, 3, day) for day in (start_day, end_day)]
        return dict(
            zip(
                ["id_pedimento", "id_pedimento_padre", "fec_inicio", "fec_fin", "ramo"],
                [request_id, parent_id, *dates, branch],
            )
        )

    rows = [
        make_request("A", None, 5, 20, "VIDA"),
        make_request("B", "A", 5, 20, "GMM"),
        make_request("C", "B", 10, 22, "AUTOS"),
        make_request("D", "A", 1, 8),
        make_request("E", ""),
        make_request("F", "unknown", 1, 31, "VIDA"),
        make_request("G", "H"),
        make_request("H", "G"),
    ]
    return create_df(spark, REQUEST, rows)


def test_outline_excludes_descendants_of_collapsed_request(forest):
    outline_df = requests.build_outline(forest, collapsed=F.col("id_pedimento") == "B")
    assert collect_sorted_tuples(outline_df, "path", "pos", "has_children") == [
        ("A", 1, True),
        ("A/B", 2, True),
        ("A/D", 3, False),
        ("E", 1, False),
    ]


def test_date_bounds_and_scope_inheritance_use_direct_parent_only(forest):
    assert collect_sorted_tuples(
        requests.find_outside_parent_dates(forest),
        "id_pedimento",
        "starts_early",
        "ends_late",
    ) == [
        ("C", False, True),
        ("D", True, False),
    ]
    branch_by_request = dict(
        collect_sorted_tuples(requests.inherit_scope(forest), "id_pedimento", "ramo")
    )
    assert branch_by_request == {
        "A": "VIDA",
        "B": "VIDA",
        "C": "GMM",
        "D": "VIDA",
        "E": None,
        "F": "VIDA",
        "G": "",
        "H": "",
    }


def test_escalation_skips_inactive_managers_and_never_cycles_back_to_owner(spark):
    hierarchy = {
        "low": ("gone", True),
        "gone": ("top", False),
        "top": ("away", True),
        "away": ("top", None),
    }
    user_rows = [
        {"id_usuario": user_id, "id_reporta_a": manager_id, "activo": is_active}
        for user_id, (manager_id, is_active) in hierarchy.items()
    ]
    assert collect_sorted_tuples(
        users.find_nearest_active_managers(create_df(spark, USER, user_rows))
    ) == [
        ("away", "top", 1),
        ("gone", "top", 1),
        ("low", "top", 2),
    ]


def test_distinct_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    df = spark.range(300_000).selectExpr(
        "string(id % 2) AS period", "string(id % 100001) AS poliza_id_nk", "'' AS rfc"
    )
    estimates = collect_sorted_tuples(
        loads.estimate_distinct_counts(df).drop("total_rows")
    )
    assert [row[2:] for row in estimates] == [(pytest.approx(100_001, rel=0.03), 0)] * 3
    assert (
        collect_sorted_tuples(
            loads.estimate_distinct_counts(df.union(df).repartition(3)).drop(
                "total_rows"
            )
        )
        == estimates
    )


def test_severity_model_trains_on_historical_incidents_and_reports_accuracy(
    spark, store
):
    rng = random.Random(2)
    description_by_severity = {
        "ALTA": "RFC incompleto",
        "BAJA": "Domicilio sin código",
        "ADVERTENCIA": "Espacios sobrantes",
    }
    rows = [{"id_bitacora": "wordless"}]
    for index, severity in enumerate(rng.choices(list(description_by_severity), k=200)):
        description = f"{description_by_severity[severity]}, {rng.choice(['ya se avisó', 'sigue en espera'])}"
        detected_at = datetime(2023, 1 + index % 12, 1)
        rows.append(
            {
                "id_bitacora": str(index),
                "severidad": severity,
                "descripcion_error": description,
                "fec_deteccion": detected_at,
            }
        )

    suggestions = collect_dicts(
        insights.suggest_severities(
            store, create_df(spark, INCIDENT, rows), datetime(2023, 12, 1)
        )
    )
    assert len(suggestions) == 17
    assert all(
        row["suggested"] == row["actual"] for row in suggestions if row["actual"]
    )
    assert collect_sorted_tuples(
        store.table(insights.SEVERITY_MODELS).read(), "judged", "accuracy"
    ) == [(16, 1.0)]
