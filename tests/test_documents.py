"""Tests for JSON document ingestion and validation. The invalid bodies are synthetic."""

from datetime import date

from tallybook.jobs import registers as jobs
from tallybook.operators.documents import ingest_documents
from tallybook.registers import INCIDENTS, REQUESTS, RULES, USERS
from tallybook.schemas import REGISTER_CALL, STORED_DOC
from tests.frames import NOW, create_df, collect_sorted_tuples

USER_JSON_FIELDS = '"id_usuario": "u", "nombre_completo": "N"'
EXPECTED_VALIDATION_RESULTS = {
    f"{{{USER_JSON_FIELDS}}}": None,
    f' {{{USER_JSON_FIELDS}, "tags": null, "fec_status": "ayer", "otro": [{{"a": 1, "a": 2}}]}}\n': None,
    f'{{{USER_JSON_FIELDS}, "activo": "yes", "activo": false, "ACTIVO": 1}}': None,
    '{"id_usuario": "u", "nombre_completo": ""}': None,
    None: "malformed",
    f"{{{USER_JSON_FIELDS}": "malformed",
    f"{{{USER_JSON_FIELDS}}} and more": "malformed",
    f"{{{USER_JSON_FIELDS}}}]": "malformed",
    f"[{{{USER_JSON_FIELDS}}}]": "malformed",
    '{"id_usuario": "", "nombre_completo": 1}': "missing_field",
    '{"ID_USUARIO": "u", "nombre_completo": "N"}': "missing_field",
    f'{{{USER_JSON_FIELDS}, "nombre_completo": null}}': "missing_field",
    '{"id_usuario": 7, "nombre_completo": "N"}': "wrong_type",
    f'{{{USER_JSON_FIELDS}, "activo": null}}': "wrong_type",
    f'{{{USER_JSON_FIELDS}, "responsabilidades": null}}': "wrong_type",
    f'{{{USER_JSON_FIELDS}, "responsabilidades": "[]"}}': "wrong_type",
    f'{{{USER_JSON_FIELDS}, "responsabilidades": [{{}}, null]}}': "wrong_type",
    f'{{{USER_JSON_FIELDS}, "responsabilidades": [{{}}, {{"es_principal": 1}}]}}': "wrong_type",
}


def documents(spark, register, *bodies):
    return create_df(
        spark,
        STORED_DOC,
        [(str(n), register.entity, body) for n, body in enumerate(bodies)],
    )


def ingested(spark, register, columns, *bodies):
    records_df, _ = ingest_documents(documents(spark, register, *bodies), register)
    return [
        row[1:] for row in collect_sorted_tuples(records_df, register.key, *columns)
    ]


def test_validates_calls_and_quarantines_invalid_records(spark, store):
    calls = [
        (n, NOW, "user", "create", None, body)
        for n, body in enumerate(EXPECTED_VALIDATION_RESULTS)
    ]
    validated_df = jobs.quarantine_invalid_calls(
        store, create_df(spark, REGISTER_CALL, calls * 2), "batch"
    )
    assert collect_sorted_tuples(validated_df, "call_id", "reason") == list(
        enumerate(EXPECTED_VALIDATION_RESULTS.values())
    )
    expected_rejections = {
        body: reason for body, reason in EXPECTED_VALIDATION_RESULTS.items() if reason
    }
    assert (
        dict(
            collect_sorted_tuples(
                store.quarantined(jobs.INVALID_CALLS), "body", "reason"
            )
        )
        == expected_rejections
    )


def test_defaults_fill_missing_fields_but_not_null_or_mistyped_fields(spark):
    bodies = [
        '{"estatus": "ATENDIDA"}',
        '{"status": null, "estatus": "X", "severidad": null}',
        '{"severidad": 3}',
    ]
    assert ingested(spark, INCIDENTS, ["status", "severidad"], *bodies) == [
        ("ATENDIDA", "BAJA"),
        (None, None),
        (None, None),
    ]


def test_ingestion_handles_schema_drift(spark):
    request_body = (
        '{"tiempos": {"fec_inicio": "2021-05-01T23:30-06:00"}, "fec_fin": "2021-02-30"}'
    )
    assert ingested(
        spark, REQUESTS, ["status", "fec_inicio", "fec_fin"], request_body
    ) == [("SOLICITADO", date(2021, 5, 1), None)]
    rule_bodies = ['{"tags_config": ["#a", 1, "#b"]}', '{"tags_config": []}']
    assert ingested(spark, RULES, ["tags_config"], *rule_bodies) == [("#a, #b",), ("",)]
    user_body = '{"responsabilidades": [{"sub_ramo": "Grupo"}, 7, {"subramo": null, "sub_ramo": "X"}]}'
    assert ingested(spark, USERS, ["responsabilidades.subramo"], user_body, "{}") == [
        (["Grupo", None],),
        ([],),
    ]


def test_load_preserves_nested_columns_and_quarantines_malformed_documents(
    spark, store
):
    docs_df = documents(
        spark,
        INCIDENTS,
        '{"id_bitacora": "other", "valores": {"valor_sugerido": "B"}}',
        '{"cut',
    )
    for _ in range(2):
        register_df = jobs.load_documents(store, INCIDENTS, docs_df, "batch")
        assert collect_sorted_tuples(register_df, "id_bitacora", "valores") == [
            ("0", {"valor_incorrecto": None, "valor_sugerido": "B"})
        ]
    assert collect_sorted_tuples(
        store.quarantined(jobs.documents_quarantine_name(INCIDENTS)), "doc_key", "body"
    ) == [("1", '{"cut')]
