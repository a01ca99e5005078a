"""Tests for dashboard metrics, calendar, coverage and streaks against hand-computed results."""

from datetime import date, datetime

import pytest

from tallybook.operators import indicators, ledger, loads, reconcile
from tallybook.schemas import INCIDENT, LEDGER, REQUEST
from tests.frames import NOW, RUN, create_df, collect_sorted_tuples


@pytest.fixture
def incidents(spark):
    columns = ("ramo", "status", "severidad", "fec_deteccion", "fec_actualizacion")
    rows = [
        ("VIDA", "ATENDIDA", "BAJA", datetime(2024, 1, 1), datetime(2024, 1, 5)),
        (
            "VIDA",
            "CERRADA-REPROCESO",
            "ALTA",
            datetime(2024, 2, 1),
            datetime(2024, 2, 2, 12),
        ),
        ("VIDA", "CERRADA-MANUAL", "ALTA", datetime(2024, 2, 1), datetime(2024, 2, 9)),
        ("GMM", "DETECTADA", "ALTA", datetime(2024, 2, 3), None),
        ("GMM", "DETECTADA", "BAJA", datetime(2024, 2, 4), None),
    ]
    common_fields = {
        "linea_negocio": "Personas",
        "activo": True,
        "usuario_atencion": "u",
    }
    return create_df(
        spark, INCIDENT, [dict(zip(columns, row)) | common_fields for row in rows]
    )


@pytest.fixture
def requests(spark):
    columns = ("id_responsable", "linea_negocio", "subramo", "status", "fec_escala")
    rows = [
        ("u", "Autos", "FLOTA", "BLOQUEADO", date(2024, 2, 15)),
        ("v", "Autos", None, None, date(2024, 2, 16)),
        ("v", "Autos", None, "FINALIZADO", date(2024, 1, 1)),
    ]
    return create_df(spark, REQUEST, [dict(zip(columns, row)) for row in rows])


def test_headline_metrics(requests, incidents):
    assert collect_sorted_tuples(
        indicators.headline(requests, incidents, NOW.date())
    ) == [
        (False, "Autos", 2, 1, 0, None, None),
        (False, "Personas", 0, 0, 1, 1.5, 0.25),
        (True, "", 2, 1, 1, 1.5, 0.25),
    ]


def test_tiles_by_scope(requests, incidents):
    tiles_df = indicators.compute_tiles_by_scope(requests, incidents, NOW.date())
    assert len(set(collect_sorted_tuples(tiles_df, "filters"))) == 12
    assert collect_sorted_tuples(tiles_df.where("filters IN ('', 'RS')")) == [
        ("", "*", "*", "*", "*", 2, 1, 1, 1.5, -2.5, 0.25),
        ("RS", "*", "", "", "*", 1, 0, 0, None, None, None),
        ("RS", "*", "", "FLOTA", "*", 1, 1, 0, None, None, None),
        ("RS", "*", "GMM", "", "*", 0, 0, 1, None, None, 0.0),
        ("RS", "*", "VIDA", "", "*", 0, 0, 0, 1.5, -2.5, 0.5),
    ]


def test_attention_time_and_remediation_exclude_dismissed_incidents(incidents):
    attention_df = indicators.compute_attention_time(incidents)
    remediation_df = indicators.remediation_rate(incidents)
    assert collect_sorted_tuples(attention_df) == [
        ("202401", 1, 4.0, None),
        ("202402", 1, 1.5, -2.5),
    ]
    assert collect_sorted_tuples(remediation_df) == [
        ("202401", 1, 1, 1.0),
        ("202402", 4, 1, 0.25),
    ]


def test_distribution_and_rollup(incidents):
    distribution_df = indicators.compute_distribution(incidents, {"branches": "ramo"})
    assert collect_sorted_tuples(distribution_df) == [
        ("branches", "GMM", 2, 0.4),
        ("branches", "VIDA", 3, 0.6),
    ]
    rollup_df = indicators.compute_scope_rollup(incidents).where(
        "scope_level IN (0, 2)"
    )
    assert collect_sorted_tuples(
        rollup_df, "ramo", "incident_count", "open_count", "open_high", "resolved"
    ) == [
        ("*", 5, 2, 1, 2),
        ("GMM", 2, 2, 1, 0),
        ("VIDA", 3, 0, 0, 2),
    ]


def test_owner_workload(requests, incidents):
    assert collect_sorted_tuples(
        indicators.compute_owner_workload(requests, incidents)
    ) == [
        ("u", "Autos", 1, 0, None, "Bloqueado"),
        ("u", "Personas", 0, 1, datetime(2024, 2, 9), "En Alerta"),
        ("v", "Autos", 2, 0, None, "Al día"),
    ]


def test_closing_calendar_uses_business_timezone(spark):
    timestamps_df = create_df(
        spark, "utc timestamp_ntz", [(datetime(2024, 3, 1, hour),) for hour in (5, 6)]
    )
    calendar_df = loads.add_closing_calendar(timestamps_df, "utc")
    assert collect_sorted_tuples(
        calendar_df, "calendar_period", "is_month_end", "prepare_at", "validate_at"
    ) == [
        ("202402", True, datetime(2024, 2, 29, 23), datetime(2024, 3, 1, 8)),
        ("202403", False, datetime(2024, 3, 31, 23), datetime(2024, 4, 1, 8)),
    ]


def test_null_period_defaults_to_given_period_or_run_month(spark):
    df = create_df(spark, "period string", [("202311",), (None,)])
    assert collect_sorted_tuples(reconcile.add_run_metadata(df, RUN), "period") == [
        ("202311",),
        ("202402",),
    ]
    assert collect_sorted_tuples(
        reconcile.add_run_metadata(df, RUN, "202301"), "period"
    ) == [("202301",), ("202311",)]


def test_reconciled_or_missing_month_ends_discrepancy_streak(spark):
    copied_counts = {
        "202311": 7,
        "202312": 11,
        "202401": 9,
        "202402": 10,
        "202403": 8,
        "202405": 5,
    }
    ledger_df = create_df(
        spark,
        LEDGER,
        [(period, "erp", "t", 10, n) for period, n in copied_counts.items()],
    )
    assert collect_sorted_tuples(
        ledger.find_discrepancy_streaks(ledger_df).drop("database", "tabla")
    ) == [
        ("202311", "202401", 3, 4, 1),
        ("202403", "202403", 1, 2, 0),
        ("202405", "202405", 1, 5, 0),
    ]
