"""Tests for data quality rules, corrections and resulting incidents. All tax IDs are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallybook.jobs import quality as jobs
from tallybook.jobs.registers import import_register
from tallybook.operators import quality
from tallybook.operators.rules import CHECKS, APPLICABLE_RULES_COL, Check, RuleSet
from tallybook.registers import INCIDENTS
from tallybook.run import Run
from tallybook.schemas import INCIDENT, LANDED_ROW, REGISTER_CALL, RULE, USER
from tests.awkward_dataset import RowGenerator
from tests.frames import NOW, RUN, collect_by_key, create_df, collect_sorted_tuples

VALID_TAX_ID = "AAAA000000AAA"


def landed(record_id, policy, tax_id, period="202401", **overrides):
    key_fields = {"period": period, "tabla": "t", "record_id": record_id}
    return key_fields | {"poliza_id_nk": policy, "rfc": tax_id} | overrides


def rule(rule_id, check_name, severity="ALTA", **overrides):
    fields = {
        "id_incidencia": rule_id,
        "nombre_funcion": check_name,
        "severidad": severity,
        "activo": True,
    }
    return fields | overrides


def incident(
    incident_id,
    policy,
    invalid_value,
    suggested_value=None,
    about="RFC corto",
    **overrides,
):
    values = {"valor_incorrecto": invalid_value, "valor_sugerido": suggested_value}
    fields = {
        "id_bitacora": incident_id,
        "poliza_id_nk": policy,
        "descripcion_error": about,
        "valores": values,
    }
    return fields | {"status": "DETECTADA", "activo": True} | overrides


def test_large_catalog_gives_same_results_with_broadcast_disabled(spark, configure):
    generator = RowGenerator(seed=4)
    landed_df = create_df(spark, LANDED_ROW, generator.landed_rows())
    incidents_df = create_df(spark, INCIDENT, generator.incidents())
    catalog = list(generator.quality_rules())
    unused_rules = [
        rule(f"x{n}", "fn_rfc_longitud", cve_producto=f"none-{n}") for n in range(2_000)
    ]

    def collect_results(rules):
        rules = RuleSet(create_df(spark, RULE, rules), NOW)
        scorecard_df = rules.scorecard(landed_df).where("checked_rows > 0")
        triaged_df = quality.correct_and_triage(landed_df, rules, incidents_df)
        return [
            collect_sorted_tuples(df)
            for df in (rules.findings(landed_df), scorecard_df, triaged_df)
        ]

    expected = collect_results(catalog)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_results(catalog + unused_rules) == expected and all(expected)


def test_runs_custom_checks_and_quarantines_rules_without_a_check(spark, store):
    rules = [
        rule("own", "fn_nota", ramo="VIDA", vigencia={"inicio": NOW, "fin": NOW}),
        rule("expired", "fn_nota", vigencia={"fin": NOW - timedelta(microseconds=1)}),
        rule("unwritten", "fn_pendiente"),
        rule("off", "fn_pendiente", activo=False),
    ]
    rows = [
        landed(record_id, "P", VALID_TAX_ID, ramo=branch, nota=note)
        for record_id, (branch, note) in enumerate(
            [("VIDA", "larga"), ("VIDA", "ok"), ("GMM", "larga"), ("VIDA", None)]
        )
    ]
    checks = {**CHECKS, "fn_nota": Check("length(nota) < 3", shows="nota")}
    findings_df = jobs.validate_rows(
        store,
        create_df(spark, LANDED_ROW, rows),
        create_df(spark, RULE, rules),
        RUN,
        checks,
    )
    assert collect_sorted_tuples(
        findings_df, "record_id", "id_incidencia", "valor_incorrecto"
    ) == [
        (0, "own", "larga"),
        (3, "own", None),
    ]
    assert collect_sorted_tuples(
        store.quarantined(jobs.RULES_WITHOUT_CHECK), "id_incidencia"
    ) == [("unwritten",)]


def test_applies_latest_correction_once_and_preserves_other_values(spark, store):
    rows = [
        landed(1, "P", "A"),
        landed(1, "P", "A"),
        landed(2, "P", None),
        landed(3, "Q", "A"),
        landed(4, None, "A"),
    ]
    incidents = [
        incident("newer", "P", "A", "B", fec_actualizacion=NOW),
        incident("undated", "P", "A", "X"),
        incident("chained", "P", "B", "C"),
        incident("for null", "P", None, "N"),
        incident("other topic", "Q", "A", "X", about="Moneda"),
        incident("no policy", None, "A", "X"),
    ]
    original_df = create_df(spark, LANDED_ROW, rows)
    changed_df = jobs.correct_rows(
        store, original_df, create_df(spark, INCIDENT, incidents)
    )
    assert collect_sorted_tuples(changed_df, "record_id", "corrected_by") == [
        (1, "newer"),
        (1, "newer"),
        (2, "for null"),
    ]
    corrected_df = jobs.corrected_rows(store)
    assert collect_sorted_tuples(corrected_df, "record_id", "rfc") == [
        (1, "B"),
        (1, "B"),
        (2, "N"),
        (3, "A"),
        (4, "A"),
    ]
    assert collect_sorted_tuples(corrected_df.drop("rfc")) == collect_sorted_tuples(
        original_df.drop("rfc")
    )


def test_corrections_support_custom_join_key_and_target_column(spark):
    landed_df = create_df(
        spark,
        LANDED_ROW,
        [landed(record_id, None, None, prima=Decimal("-5")) for record_id in (7, 8)],
    )
    incidents = [
        incident("a", "7", "-5.00", "5", about="Prima"),
        incident("b", "8", "-5.00", "cinco", about="Prima"),
    ]
    corrected_df = quality.apply_corrections(
        landed_df, create_df(spark, INCIDENT, incidents), "record_id", "prima"
    )
    assert collect_sorted_tuples(corrected_df, "record_id", "prima") == [
        (7, Decimal("5")),
        (8, Decimal("-5")),
    ]


def test_cycle_holds_only_high_severity_failures_and_rerun_overwrites_them(
    spark, store
):
    landed_df = create_df(
        spark,
        LANDED_ROW,
        [
            landed(1, "P", "A", moneda="MXN"),
            landed(2, "Q", "A"),
            landed(3, "Q", VALID_TAX_ID),
        ],
    )
    catalog_df = create_df(
        spark,
        RULE,
        [rule("id", "fn_rfc_longitud"), rule("currency", "fn_moneda_catalogo", "BAJA")],
    )
    corrections = [
        incident("p", "P", "A", VALID_TAX_ID),
        incident("q", "Q", "A", VALID_TAX_ID),
    ]

    summary_df = jobs.run_quality_cycle(
        store, landed_df, catalog_df, create_df(spark, INCIDENT, corrections[:1]), RUN
    )
    assert collect_sorted_tuples(summary_df) == [("202401", "t", 3, 3, 1, 2, 1, 2)]
    assert jobs.published_rows(store).columns == landed_df.columns
    assert collect_sorted_tuples(jobs.published_rows(store), "record_id", "rfc") == [
        (1, VALID_TAX_ID),
        (3, VALID_TAX_ID),
    ]
    assert collect_sorted_tuples(
        jobs.held_rows(store), "record_id", "failed_rules"
    ) == [(2, ["currency", "id"])]

    jobs.run_quality_cycle(
        store, landed_df, catalog_df, create_df(spark, INCIDENT, corrections), RUN
    )
    assert (jobs.published_rows(store).count(), jobs.held_rows(store).count()) == (3, 0)


def test_single_period_run_preserves_other_periods(spark, store):
    catalog_df = create_df(spark, RULE, [rule("id", "fn_rfc_longitud")])
    empty_incidents_df = create_df(spark, INCIDENT, [])
    for tax_id, period in (("A", None), (VALID_TAX_ID, "202401")):
        landed_df = create_df(
            spark,
            LANDED_ROW,
            [landed(1, "P", tax_id, "202312"), landed(2, "P", tax_id)],
        )
        jobs.validate_rows(store, landed_df, catalog_df, RUN, period=period)
        jobs.run_quality_cycle(
            store, landed_df, catalog_df, empty_incidents_df, RUN, period=period
        )
        jobs.correct_rows(store, landed_df, empty_incidents_df, period=period)
    assert collect_sorted_tuples(jobs.corrected_rows(store), "record_id", "rfc") == [
        (1, "A"),
        (2, VALID_TAX_ID),
    ]
    assert collect_sorted_tuples(store.table(jobs.FINDINGS_TABLE).read(), "period") == [
        ("202312",)
    ]
    assert collect_sorted_tuples(jobs.held_rows(store), "period") == [("202312",)]
    assert collect_sorted_tuples(jobs.published_rows(store), "period") == [("202401",)]


@pytest.fixture
def register(spark, store):
    existing_incidents = [
        incident("known", "P", "A"),
        incident("mended", "Q", "A"),
        incident("unlanded", "Z", "A"),
    ]
    import_register(store, INCIDENTS, create_df(spark, INCIDENT, existing_incidents))
    return store.register(INCIDENTS)


def test_opening_incidents_for_untracked_findings_is_idempotent(spark, store, register):
    incidents_before = collect_by_key(register.read(), "id_bitacora")
    rows = [
        landed(1, "P", "A"),
        landed(2, "P", None),
        landed(3, "P", None, "202312"),
        landed(4, "", "A"),
    ]
    catalog_df = create_df(spark, RULE, [rule("id", "fn_rfc_longitud", "WARNING")])
    findings_df = RuleSet(catalog_df, NOW).findings(create_df(spark, LANDED_ROW, rows))

    (new_key,) = collect_by_key(
        jobs.open_incidents(store, findings_df, RUN).where("is_new"), "new_incident"
    )
    incidents_after = collect_by_key(register.read(), "id_bitacora")
    assert incidents_after == incidents_before | {new_key: incidents_after[new_key]}
    checked_cols = (
        "status",
        "fase_proceso",
        "activo",
        "severidad",
        "fec_deteccion",
        "fec_actualizacion",
    )
    assert [incidents_after[new_key][name] for name in checked_cols] == [
        "DETECTADA",
        "MIT_VALIDACION",
        True,
        "ADVERTENCIA",
        NOW,
        NOW,
    ]
    assert collect_sorted_tuples(
        store.quarantined(jobs.FINDINGS_WITHOUT_POLICY), "record_id"
    ) == [(4,)]

    jobs.open_incidents(store, findings_df, Run.start(time=datetime(2024, 3, 1)))
    assert collect_by_key(register.read(), "id_bitacora") == incidents_after

    rechecked_df = quality.recheck_incidents(
        register.read(), create_df(spark, LANDED_ROW, rows), NOW
    )
    assert collect_by_key(rechecked_df, "id_bitacora")[new_key]["rows_still_wrong"] == 1


def test_closes_only_incidents_fixed_in_latest_period(spark, store, register):
    incidents_before = collect_by_key(register.read(), "id_bitacora")
    rows = [
        landed(1, "P", "A"),
        landed(2, "P", VALID_TAX_ID),
        landed(3, "Q", "A", "202312"),
        landed(4, "Q", VALID_TAX_ID),
    ]
    jobs.close_reprocessed_incidents(store, create_df(spark, LANDED_ROW, rows), RUN)
    closed_incident = incidents_before["mended"] | {
        "status": "CERRADA-REPROCESO",
        "fec_actualizacion": NOW,
    }
    assert collect_by_key(register.read(), "id_bitacora") == incidents_before | {
        "mended": closed_incident
    }


def test_incident_stays_open_while_value_is_null_or_empty(spark):
    incidents_df = create_df(
        spark, INCIDENT, [incident("blank", "P", ""), incident("null", "Q", None)]
    )
    landed_df = create_df(spark, LANDED_ROW, [landed(1, "P", None), landed(2, "Q", "")])
    rechecked_df = quality.recheck_incidents(incidents_df, landed_df, NOW)
    assert collect_sorted_tuples(rechecked_df, "rows_still_wrong", "closed") == [
        (1, False),
        (1, False),
    ]


def test_new_incidents_get_most_frequent_scope_and_matching_owner(
    spark, store, register
):
    life_scope, health_scope = (
        {"linea_negocio": "Personas", "ramo": branch} for branch in ("VIDA", "GMM")
    )
    rows = [landed(1, "N", "A", **life_scope)] * 2 + [
        landed(2, "N", "A", **health_scope),
        landed(3, "M", "A"),
    ]
    users = [
        {"id_usuario": user_id, "activo": True, "responsabilidades": [scope]}
        for user_id, scope in {"life": life_scope, "health": health_scope}.items()
    ]
    input_dfs = (
        create_df(spark, LANDED_ROW, rows),
        create_df(spark, RULE, [rule("id", "fn_rfc_longitud", severity=None)]),
        create_df(spark, USER, users),
    )
    new_incidents_df = jobs.triage_findings(store, *input_dfs, RUN)
    assert collect_sorted_tuples(
        new_incidents_df,
        "poliza_id_nk",
        "findings",
        "ramo",
        "candidates",
        "usuario_atencion",
    ) == [
        ("M", 1, "", 0, None),
        ("N", 3, "VIDA", 1, "life"),
    ]
    snapshot = collect_sorted_tuples(register.read())
    assert (
        jobs.triage_findings(store, *input_dfs, RUN).isEmpty()
        and collect_sorted_tuples(register.read()) == snapshot
    )


def test_preview_counts_rows_held_and_released_by_pending_rules(spark):
    rows = [
        landed(1, "P", "A", moneda="MXN"),
        landed(2, "P", VALID_TAX_ID),
        landed(3, "Q", "A"),
    ]
    calls = [
        (1, NOW, "rule", "delete", "id"),
        (
            2,
            NOW,
            "rule",
            "create",
            None,
            json.dumps(rule("currency", "fn_moneda_catalogo")),
        ),
    ]
    impact_df = jobs.preview_rule_changes(
        create_df(spark, LANDED_ROW, rows),
        create_df(spark, RULE, [rule("id", "fn_rfc_longitud")]),
        create_df(spark, REGISTER_CALL, calls),
        RUN,
    )
    assert collect_sorted_tuples(impact_df) == [("202401", "", 3, 2, 2, 1, 1, 1)]


def test_preview_deduplicates_rows_and_rules_before_matching(spark, monkeypatch):
    matched_rule_counts = []
    original_method = RuleSet.with_covering_rules

    def spy_with_covering_rules(*args):
        matched_df = original_method(*args)
        matched_rule_counts.append(
            [
                len(rules)
                for (rules,) in collect_sorted_tuples(matched_df, APPLICABLE_RULES_COL)
            ]
        )
        return matched_df

    monkeypatch.setattr(RuleSet, "with_covering_rules", spy_with_covering_rules)
    rows = [
        landed(n, f"P{n}", "A", period)
        for n in range(50)
        for period in ("202312", "202401")
    ]
    catalog = [
        rule(f"r{n}", "fn_rfc_longitud", ("BAJA", "ALTA")[n % 2]) for n in range(40)
    ]
    current_rules, pending_rules = (
        RuleSet(create_df(spark, RULE, rules), NOW) for rules in (catalog[:1], catalog)
    )
    impact_df = current_rules.impact_of(
        pending_rules, create_df(spark, LANDED_ROW, rows)
    )
    assert collect_sorted_tuples(impact_df, "newly_held", "affected_policies") == [
        (50, 50),
        (50, 50),
    ]
    assert matched_rule_counts == [[0], [1]]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_preview_handles_nulls_empty_values_and_duplicate_rows(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    valid_fields = {
        "moneda": "MXN",
        "prima": Decimal(1),
        "fec_inicio": NOW.date(),
        "fec_fin": NOW.date(),
    }
    rows = [
        *[landed(1, "P", None, **valid_fields)] * 2,
        landed(2, "P", "", ramo="", subramo="", **valid_fields),
        landed(3, None, "A", **valid_fields),
        landed(4, "", "A", **valid_fields),
        landed(5, "Q", VALID_TAX_ID, **valid_fields),
        landed(6, "Q", "A", ramo="VIDA", **valid_fields),
        landed(7, "Q", "A", ramo="vida", **valid_fields),
        landed(8, "R", VALID_TAX_ID, None, subramo="S"),
        landed(9, "S", VALID_TAX_ID, None),
    ]
    current_rules = [rule("id", "fn_rfc_longitud")] * 2 + [
        rule("id", "fn_prima_positiva", None)
    ]
    pending_rules = [
        rule("id", "fn_rfc_longitud", ramo="VIDA", subramo=""),
        rule(None, "fn_moneda_catalogo", subramo="S"),
    ]

    def collect_impact(current_rules, pending_rules, rows):
        before, after = (
            RuleSet(create_df(spark, RULE, rules), NOW)
            for rules in (current_rules, pending_rules)
        )
        return collect_sorted_tuples(
            before.impact_of(after, create_df(spark, LANDED_ROW, rows))
        )

    assert collect_impact(current_rules, pending_rules, rows) == [
        (None, "", 2, 0, 1, 1, 0, 1),
        ("202401", "", 6, 5, 0, 0, 5, 1),
        ("202401", "VIDA", 1, 1, 1, 0, 0, 0),
        ("202401", "vida", 1, 1, 0, 0, 1, 1),
    ]
    assert collect_impact([], [], rows[:2]) == [("202401", "", 2, 0, 0, 0, 0, 0)]
    assert collect_impact(current_rules, pending_rules, []) == []
