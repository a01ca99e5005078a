"""Tests for batch writes to the registers, compared with a sequential replay."""

import json
import random
from datetime import datetime, timedelta

import pytest

from tallybook.jobs import registers as jobs
from tallybook.operators import changes, folios
from tallybook.operators.incidents import find_redundant_incidents
from tallybook.operators.scope_edits import edit_scopes
from tallybook.registers import COMMENTS, EDITABLE_REGISTERS, INCIDENTS, RULES, USERS
from tallybook.schemas import COMMENT, INCIDENT, REGISTER_CALL, REQUEST, RULE, USER
from tests.frames import NOW, collect_by_key, create_df, collect_sorted_tuples

EARLIER = datetime(2023, 1, 1)


def generate_random_calls(register, count=120):
    """Yield calls with repeated keys and tied timestamps.

    Each call writes its own ID to the required fields as a marker.
    """
    rng = random.Random(register.entity)
    for call_id in range(count):
        key = f"k{rng.randrange(30)}"
        operation = rng.choice(["create", "update", "update", "delete"])
        body = dict.fromkeys(register.required, str(call_id)) | {
            "valores": {},
            "status": "NUEVO",
        }
        body |= {
            register.key: key,
            "activo": rng.choice([True, True, False, "invalid"]),
        }
        received_at = NOW + timedelta(minutes=rng.randrange(20))
        yield call_id, received_at, register.entity, operation, key, json.dumps(body)


def replay_calls(register, records, calls):
    """Apply calls sequentially and return the final records and rejection reasons.

    Each record is a (marker, activo, status, timestamp) tuple.
    """
    records, rejections = dict(records), {}
    for call_id, received_at, _, operation, key, body in sorted(
        calls, key=lambda call: (call[1], call[0])
    ):
        active = json.loads(body)["activo"]
        if operation != "delete" and active == "invalid":
            rejections[call_id] = "wrong_type"
        elif operation == "create" and key in records and register is not USERS:
            rejections[call_id] = "exists"
        elif operation != "create" and key not in records:
            rejections[call_id] = "not_found"
        elif operation == "delete":
            deleted_statuses = {
                "incident": "CERRADA-MANUAL",
                "request": "CANCELADO",
                "rule": "INACTIVO",
            }
            records[key] = (
                records[key][0],
                False,
                deleted_statuses.get(register.entity, records[key][2]),
                received_at,
            )
        elif register is RULES:
            active = active or operation == "create"
            records[key] = (
                str(call_id),
                active,
                "ACTIVO" if active else "INACTIVO",
                received_at,
            )
        else:
            records[key] = (str(call_id), active, "NUEVO", received_at)
    return records, rejections


@pytest.mark.parametrize(
    "register", EDITABLE_REGISTERS.values(), ids=EDITABLE_REGISTERS
)
def test_batch_matches_sequential_replay_and_is_idempotent(spark, store, register):
    columns = [register.key, register.required[1], "activo", "status", register.stamp]
    existing = {f"k{n}": ("stored", True, "VIEJO", EARLIER) for n in range(20, 35)}
    rows = [dict(zip(columns, (key, *values))) for key, values in existing.items()]
    jobs.import_register(store, register, create_df(spark, register.schema, rows))
    calls = list(generate_random_calls(register))
    records, rejections = replay_calls(register, existing, calls)

    for _ in range(2):
        state_df = jobs.apply_calls(
            store, register, create_df(spark, REGISTER_CALL, calls + calls[:40]), "b"
        )
        assert state_df.schema.simpleString() == register.schema.simpleString()
        assert collect_sorted_tuples(state_df, *columns) == sorted(
            (key, *values) for key, values in records.items()
        )
    quarantined_df = store.quarantined(jobs.calls_quarantine_name(register))
    assert collect_sorted_tuples(quarantined_df, "call_id", "reason") == sorted(
        rejections.items()
    )


@pytest.fixture
def incidents(spark):
    record = {
        "id_bitacora": "A",
        "fec_deteccion": EARLIER,
        "severidad": "BAJA",
        "activo": False,
    }
    return create_df(spark, INCIDENT, [record])


@pytest.fixture
def new_rows(spark):
    rows = [("A", "ALTA", 1), ("B", "MEDIA", 3), ("B", "ALTA", 2), (None, "ALTA", 4)]
    required_exprs = (
        "'P' AS poliza_id_nk",
        "'short' AS descripcion_error",
        "('a', 'b') AS valores",
    )
    df = create_df(spark, "id_bitacora string, severidad string, seq int", rows)
    return df.selectExpr("*", *required_exprs)


def test_insert_keeps_first_row_per_new_key(incidents, new_rows):
    result = changes.insert_if_absent(incidents, new_rows, INCIDENTS, NOW)
    assert collect_sorted_tuples(
        result.state,
        "id_bitacora",
        "severidad",
        "status",
        "fec_deteccion",
        "fec_actualizacion",
    ) == [
        ("A", "BAJA", None, EARLIER, None),
        ("B", "ALTA", "DETECTADA", NOW, NOW),
    ]
    assert collect_sorted_tuples(result.refused, "call_id", "reason") == [
        (1, "exists"),
        (3, "exists"),
        (4, "missing_field"),
    ]


def test_upsert_keeps_latest_row_per_key(incidents, new_rows):
    result = changes.upsert_by_key(incidents, new_rows, INCIDENTS, NOW)
    assert collect_sorted_tuples(result.state, "id_bitacora", "severidad") == [
        ("A", "ALTA"),
        ("B", "MEDIA"),
    ]


def test_full_update_resets_omitted_columns_and_partial_update_keeps_them(
    incidents, new_rows
):
    columns = ("severidad", "fec_deteccion", "activo", "fec_actualizacion")
    full_update = changes.update_by_key(incidents, new_rows, INCIDENTS, NOW)
    assert collect_sorted_tuples(full_update.state, *columns) == [
        ("ALTA", None, True, NOW)
    ]
    partial_update = changes.update_by_key(
        incidents, new_rows, INCIDENTS, NOW, columns=["severidad"]
    )
    assert collect_sorted_tuples(partial_update.state, *columns) == [
        ("ALTA", EARLIER, False, NOW)
    ]


def test_soft_delete_keeps_the_record(incidents, new_rows):
    result = changes.soft_delete(incidents, new_rows, INCIDENTS, NOW)
    assert collect_sorted_tuples(result.state, "severidad", "status", "activo") == [
        ("BAJA", "CERRADA-MANUAL", False)
    ]


def test_bulk_edit_quarantines_incomplete_records_and_is_idempotent(spark, store):
    valid_record = dict.fromkeys(
        ["poliza_id_nk", "severidad", "descripcion_error", "status"], "x"
    )
    valid_record |= {"valores": {}, "tags_config": [], "activo": True}
    overrides = {
        "good": {},
        "no policy": {"poliza_id_nk": None},
        "no flag": {"activo": None},
    }
    new_df = create_df(
        spark,
        INCIDENT,
        [
            valid_record | {"id_bitacora": key} | fields
            for key, fields in overrides.items()
        ],
    )

    def insert(current_df):
        return changes.insert_if_absent(current_df, new_df, INCIDENTS, NOW)

    for _ in range(2):
        assert collect_sorted_tuples(
            jobs.apply_bulk_edit(store, INCIDENTS, insert, "b"), "id_bitacora"
        ) == [("good",)]
    quarantined_df = store.quarantined(jobs.edits_quarantine_name(INCIDENTS))
    assert collect_sorted_tuples(quarantined_df, "record.id_bitacora", "reason") == [
        ("no flag", "wrong_type"),
        ("no policy", "missing_field"),
    ]


def test_only_open_duplicates_of_open_incidents_are_redundant(spark):
    columns = ("id_bitacora", "poliza_id_nk", "status", "severidad", "fec_deteccion")
    rows = [
        ("resolved first", "P", "ATENDIDA", "ALTA", EARLIER),
        ("recurrence", "P", "DETECTADA", "BAJA", NOW),
        ("open first", "Q", "DETECTADA", "BAJA", EARLIER),
        ("resolved repeat", "Q", "ATENDIDA", "BAJA", NOW),
        ("open repeat", "Q", "DETECTADA", "BAJA", NOW),
        ("milder", "R", "DETECTADA", "BAJA", EARLIER),
        ("blocking", "R", "DETECTADA", "ALTA", NOW),
    ]
    incidents_df = create_df(
        spark, INCIDENT, [dict(zip(columns, row), activo=True) for row in rows]
    )
    assert collect_sorted_tuples(
        find_redundant_incidents(incidents_df), "id_bitacora"
    ) == [("milder",), ("open repeat",)]


def test_rule_update_preserves_validity_period(spark):
    validity = {"inicio": EARLIER, "fin": None}
    existing_df = create_df(spark, RULE, [{"id_incidencia": "R", "vigencia": validity}])
    required_fields = dict.fromkeys(RULES.required, "R")
    updates_df = create_df(
        spark, RULE, [required_fields | {"status": "ACTIVO", "activo": False}]
    )
    assert collect_sorted_tuples(
        changes.update_by_key(existing_df, updates_df, RULES, NOW).state,
        "status",
        "vigencia",
    ) == [("INACTIVO", validity)]


def test_scope_edits_match_sequential_replay_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(11)
    scopes_by_user = {"busy": ["x", "y"], "quiet": [], "idle": ["x"]}
    users = [
        {
            "id_usuario": user,
            "responsabilidades": [{"ramo": branch} for branch in scopes] or None,
        }
        for user, scopes in scopes_by_user.items()
    ]
    calls, ignored = [], []
    for call_id in range(70):
        user, position = rng.choice(["busy"] * 8 + ["quiet", "unknown"]), rng.randrange(
            -1, 6
        )
        operation = rng.choice(["add", "remove"])
        body = json.dumps(
            {"linea_negocio": "Autos", "ramo": str(call_id), "pos": position}
        )
        calls.append((call_id, NOW, "scope", operation, user, body))
        if user in scopes_by_user and operation == "add":
            scopes_by_user[user].append(str(call_id))
        elif user in scopes_by_user and 0 <= position < len(scopes_by_user[user]):
            del scopes_by_user[user][position]
        else:
            ignored.append((call_id,))

    result = edit_scopes(
        create_df(spark, USER, users), create_df(spark, REGISTER_CALL, calls * 2)
    )
    assert collect_sorted_tuples(
        result.edited, "id_usuario", "responsabilidades.ramo"
    ) == [
        ("busy", scopes_by_user["busy"]),
        ("quiet", scopes_by_user["quiet"]),
    ]
    assert collect_sorted_tuples(result.ignored, "call_id") == ignored
    assert sum(
        applied for (applied,) in collect_sorted_tuples(result.edited, "edits_applied")
    ) == 70 - len(ignored)


def test_scope_edits_match_sequential_replay_for_skewed_user(spark):
    rng, scopes, edits = random.Random(3), [], []
    for n in range(40_000):
        if n < 15_000 or rng.random() < 0.25:
            scopes.append(str(n))
            edits.append(("add", {"linea_negocio": "Autos", "ramo": str(n)}))
        else:
            position = rng.choice([len(scopes) - 1, rng.randrange(len(scopes))])
            del scopes[position]
            edits.append(("remove", {"pos": position}))
    calls = [
        (n, NOW, "scope", operation, "u", json.dumps(body))
        for n, (operation, body) in enumerate(edits)
    ]
    result = edit_scopes(
        create_df(spark, USER, [("u",)]), create_df(spark, REGISTER_CALL, calls)
    )
    assert collect_sorted_tuples(
        result.edited, "responsabilidades.ramo", "edits_applied"
    ) == [(scopes, 40_000)]


def test_append_comments_is_idempotent_with_stable_ids(spark, store):
    def make_comment_call(call_id, text):
        body = {
            "id_comentario": "old",
            "id_pedimento": "P",
            "id_usuario_emisor": "u",
            "texto": text,
        }
        return call_id, NOW, "comment", "create", "other", json.dumps(body)

    jobs.import_comments(
        store, create_df(spark, COMMENT, [("old", "P", "u", "hola", EARLIER)])
    )
    calls = [
        make_comment_call(1, "hola"),
        make_comment_call(1, "hola"),
        make_comment_call(2, "hola"),
        make_comment_call(3, "\N{NO-BREAK SPACE}"),
        make_comment_call(4, 4),
    ]
    calls_df = create_df(spark, REGISTER_CALL, calls)
    comments_by_id = collect_by_key(
        jobs.append_comments(store, calls_df, "first"), "id_comentario"
    )
    assert sorted(comment["fec_hora"] for comment in comments_by_id.values()) == [
        EARLIER,
        NOW,
        NOW,
    ]
    assert (
        collect_by_key(jobs.append_comments(store, calls_df, "first"), "id_comentario")
        == comments_by_id
    )
    quarantined_df = store.quarantined(jobs.calls_quarantine_name(COMMENTS))
    assert collect_sorted_tuples(quarantined_df, "call_id", "reason") == [
        (3, "blank_text"),
        (4, "wrong_type"),
    ]


def test_folios_continue_from_max_sequence_number_per_year(spark):
    ids = ["PED-2023-007", "PED-2023-8-9", "PED-2024-04", "PED-2024-999", "PED-2024-x"]
    requests_df = create_df(spark, REQUEST, zip(ids))
    assert collect_sorted_tuples(
        folios.get_next_folios(requests_df, [2023, 2024, 2025]), "next_id"
    ) == [
        ("PED-2023-008",),
        ("PED-2024-1000",),
        ("PED-2025-001",),
    ]
    drafts_df = create_df(
        spark, "name string, folio_year int", [("b", 2024), ("a", 2024), ("c", 2025)]
    )
    assert collect_sorted_tuples(
        folios.assign_folios(requests_df, drafts_df, ["name"]), "name", "id_pedimento"
    ) == [
        ("a", "PED-2024-1000"),
        ("b", "PED-2024-1001"),
        ("c", "PED-2025-001"),
    ]
