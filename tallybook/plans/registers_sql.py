"""DuckDB SQL equivalents of `plans.registers`. Register calls are replayed sequentially."""

from tallybook.plans.common_sql import join_list, strip_whitespace

_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_ISO_TIMESTAMP_PATTERN = _ISO_DATE_PATTERN + r"T([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?"
_PARSED_DOCUMENT = "CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END"
_SCOPE_COLUMNS = ("linea_negocio", "ramo", "subramo", "cve_producto")


def _get_field(name: str, owner: str = "doc") -> str:
    """Build SQL to extract a JSON field (NULL if absent). Duplicate keys use the last value."""
    position = f"list_position(list_reverse(json_keys({owner})), '{name}')"
    return f"list_reverse(json_extract({owner}, '$.*'))[{position}]"


def _coalesce(value: str, *fallbacks: str) -> str:
    return f"coalesce({value}, {', '.join(fallbacks)})"


def _json_literal(literal: str) -> str:
    return f"'{literal}'::JSON"


def _as_string(value: str) -> str:
    return f"(CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END)"


def _as_boolean(value: str) -> str:
    return (
        f"(CASE WHEN json_type({value}) = 'BOOLEAN' THEN {value}::VARCHAR = 'true' END)"
    )


def _parse_temporal(value: str, pattern: str, sql_type: str) -> str:
    text = _as_string(value)
    is_match = f"regexp_full_match({text}, '{pattern}')"
    return f"(CASE WHEN {is_match} THEN TRY_CAST({text} AS {sql_type}) END)"


def _as_timestamp(value: str) -> str:
    return _parse_temporal(value, _ISO_TIMESTAMP_PATTERN, "TIMESTAMP")


def _as_array(value: str, json_type: str, item_expr: str) -> str:
    items = f"list_filter(json_extract({value}, '$[*]'), lambda e: json_type(e) = '{json_type}')"
    parsed_items = f"list_transform({items}, lambda item: {item_expr})"
    return f"(CASE WHEN json_type({value}) = 'ARRAY' THEN {parsed_items} END)"


def _as_string_array(value: str) -> str:
    return _as_array(value, "VARCHAR", _as_string("item"))


def _string_columns(*names: str, default: str = "NULL") -> str:
    return ", ".join(
        f"{_as_string(_coalesce(_get_field(name), default))} AS {name}"
        for name in names
    )


def _parse_responsibilities(fallbacks: dict[str, str]) -> str:
    values = {
        name: _coalesce(_get_field(name, "item"), fallbacks.get(name, "NULL"))
        for name in (*_SCOPE_COLUMNS, "es_principal")
    }
    fields = [f"{name} := {_as_string(values[name])}" for name in _SCOPE_COLUMNS]
    struct_expr = f"struct_pack({', '.join(fields)}, es_principal := {_as_boolean(values['es_principal'])})"
    return _as_array(
        _coalesce(_get_field("responsabilidades"), _json_literal("[]")),
        "OBJECT",
        struct_expr,
    )


def _format_responsibilities(responsibilities: str) -> str:
    fields = [
        f"coalesce(duty.{name}::VARCHAR, '?')"
        for name in (*_SCOPE_COLUMNS, "es_principal")
    ]
    non_null = f"list_filter({responsibilities}, lambda duty: duty IS NOT NULL)"
    return join_list(
        f"list_transform({non_null}, lambda duty: concat_ws('/', {', '.join(fields)}))",
        "|",
    )


_EMPTY_TEXT = _json_literal('""')
_EMPTY_LIST = _json_literal("[]")
_TRUE = _json_literal("true")

FLAT_INCIDENT_COLUMNS = f"""id_bitacora, poliza_id_nk, id_pedimento_ref, fec_deteccion, fec_actualizacion,
    status, usuario_atencion, severidad, linea_negocio, ramo, sub_ramo, cve_producto, fase_proceso,
    descripcion_error, valores.valor_incorrecto, valores.valor_sugerido,
    {join_list("tags_config", "|")} AS tags, activo"""
FLAT_REQUEST_COLUMNS = f"""id_pedimento, id_pedimento_padre, titulo, id_responsable,
    {join_list("usuarios_involucrados", "|")} AS participants, status, fec_inicio, fec_fin, fec_escala,
    linea_negocio, ramo, subramo, cve_producto, {join_list("tags_pedimento", "|")} AS tags, activo,
    fec_status"""
FLAT_RULE_COLUMNS = """id_incidencia, nombre_funcion, descripcion, severidad, linea_producto, ramo, subramo,
    cve_producto, tags_config, status, activo, fec_status,
    vigencia.inicio AS vigencia_inicio, vigencia.fin AS vigencia_fin"""
FLAT_USER_COLUMNS = f"""id_usuario, nombre_completo, correo_electronico, id_reporta_a, rol_jerarquico,
    {_format_responsibilities("responsabilidades")} AS duties, tags, activo, status, fec_status"""

_INCIDENT_STRING_COLUMNS = _string_columns(
    "poliza_id_nk",
    "id_pedimento_ref",
    "usuario_atencion",
    "linea_negocio",
    "ramo",
    "sub_ramo",
    "cve_producto",
    "descripcion_error",
)
_VALUE_PAIR = f"""struct_pack(
    valor_incorrecto := {_as_string(_get_field("valor_incorrecto", _get_field("valores")))},
    valor_sugerido := {_as_string(_get_field("valor_sugerido", _get_field("valores")))}) AS valores"""
_REQUEST_STRING_FIELDS = (
    "id_pedimento_padre",
    "titulo",
    "id_responsable",
    *_SCOPE_COLUMNS,
)
_REQUEST_DATE_FIELDS = ("fec_inicio", "fec_fin", "fec_escala")
_RULE_STRING_FIELDS = (
    "nombre_funcion",
    "descripcion",
    "severidad",
    "linea_producto",
    *_SCOPE_COLUMNS[1:],
)
_USER_STRING_FIELDS = ("nombre_completo", "correo_electronico", "id_reporta_a", "tags")


def _ingest_sql(entity: str, output_columns: str, parsed_columns: str) -> str:
    docs = f"SELECT doc_key, {_PARSED_DOCUMENT} AS doc FROM stored_docs WHERE entity = '{entity}'"
    return f"SELECT {output_columns} FROM (SELECT {parsed_columns} FROM ({docs}) WHERE doc IS NOT NULL)"


def _as_date(value: str) -> str:
    return (
        _parse_temporal(
            value, f"{_ISO_DATE_PATTERN}|{_ISO_TIMESTAMP_PATTERN}", "TIMESTAMP"
        )
        + "::DATE"
    )


ARCHIVED_INCIDENTS = _ingest_sql(
    "incident",
    "*",
    f"""doc_key AS id_bitacora, {_INCIDENT_STRING_COLUMNS}, {_string_columns("fase_proceso")}, {_VALUE_PAIR},
    json_type({_get_field("valores")}) = 'OBJECT' AS has_values,
    {_as_timestamp(_get_field("fec_deteccion"))} AS fec_deteccion,
    {_as_timestamp(_get_field("fec_actualizacion"))} AS fec_actualizacion,
    {_string_columns("status", default=_get_field("estatus"))},
    {_string_columns("severidad", default=_json_literal('"BAJA"'))},
    {_as_string_array(_get_field("tags_config"))} AS tags_config, {_as_boolean(_get_field("activo"))} AS activo""",
)

INCIDENT_DOCS_INGEST = f"SELECT {FLAT_INCIDENT_COLUMNS} FROM ({ARCHIVED_INCIDENTS})"

REQUEST_DOCS_INGEST = _ingest_sql(
    "request",
    FLAT_REQUEST_COLUMNS,
    f"""doc_key AS id_pedimento, {_string_columns(*_REQUEST_STRING_FIELDS)},
    {_string_columns("status", default=_coalesce(_get_field("estatus"), _json_literal('"SOLICITADO"')))},
    {_as_date(_coalesce(_get_field("fec_inicio"), _get_field("fec_inicio", _get_field("tiempos"))))} AS fec_inicio,
    {_as_date(_get_field("fec_fin"))} AS fec_fin, {_as_date(_get_field("fec_escala"))} AS fec_escala,
    {_as_string_array(_get_field("usuarios_involucrados"))} AS usuarios_involucrados,
    {_as_string_array(_get_field("tags_pedimento"))} AS tags_pedimento,
    {_as_boolean(_get_field("activo"))} AS activo, {_as_timestamp(_get_field("fec_status"))} AS fec_status""",
)

RULE_DOCS_INGEST = _ingest_sql(
    "rule",
    FLAT_RULE_COLUMNS,
    f"""doc_key AS id_incidencia, {_string_columns(*_RULE_STRING_FIELDS)},
    {_coalesce(_as_string(_get_field("tags_config")), join_list(_as_string_array(_get_field("tags_config")), ", "))} AS tags_config,
    {_string_columns("status", default=_json_literal('"ACTIVO"'))},
    {_as_boolean(_get_field("activo"))} AS activo, {_as_timestamp(_get_field("fec_status"))} AS fec_status,
    struct_pack(inicio := {_as_timestamp(_get_field("inicio", _get_field("vigencia")))},
        fin := {_as_timestamp(_get_field("fin", _get_field("vigencia")))}) AS vigencia""",
)

USER_DOCS_INGEST = _ingest_sql(
    "user",
    FLAT_USER_COLUMNS,
    f"""doc_key AS id_usuario, {_string_columns(*_USER_STRING_FIELDS, "rol_jerarquico", "status")},
    {_parse_responsibilities({"subramo": _get_field("sub_ramo", "item")})} AS responsabilidades,
    {_as_boolean(_get_field("activo"))} AS activo, {_as_timestamp(_get_field("fec_status"))} AS fec_status""",
)


def _has_invalid_type(allowed_types: str, *names: str, owner: str = "doc") -> str:
    return " OR ".join(
        f"json_type({_get_field(name, owner)}) NOT IN ({allowed_types})"
        for name in names
    )


def _has_invalid_string(*names: str, owner: str = "doc") -> str:
    return _has_invalid_type("'VARCHAR', 'NULL'", *names, owner=owner)


def _has_invalid_array(
    name: str, is_invalid_item: str = "json_type(item) <> 'VARCHAR'"
) -> str:
    invalid_items = f"list_filter(json_extract({_get_field(name)}, '$[*]'), lambda item: {is_invalid_item})"
    return f"""{_has_invalid_type("'ARRAY'", name)} OR len({invalid_items}) > 0"""


def _rejection_reason(required_fields: tuple[str, ...], *type_checks: str) -> str:
    null_checks = [
        f"coalesce(json_type({_get_field(name)}), 'NULL') = 'NULL'"
        for name in required_fields
    ]
    return f"""CASE WHEN doc IS NULL THEN 'malformed'
        WHEN {" OR ".join(null_checks)} OR {_as_string(_get_field(required_fields[0]))} = '' THEN 'missing_field'
        WHEN {" OR ".join(type_checks)} THEN 'wrong_type' END"""


_HAS_INVALID_ACTIVE_FLAG = _has_invalid_type("'BOOLEAN'", "activo")
_REJECTION_REASONS = {
    "incident": _rejection_reason(
        ("id_bitacora", "poliza_id_nk", "severidad", "descripcion_error", "valores"),
        _has_invalid_string(
            "id_bitacora", "poliza_id_nk", "id_pedimento_ref", "usuario_atencion"
        ),
        _has_invalid_string(
            "fec_deteccion", "fec_actualizacion", "severidad", "descripcion_error"
        ),
        _has_invalid_string(
            "linea_negocio", "ramo", "sub_ramo", "cve_producto", "fase_proceso"
        ),
        _has_invalid_string(
            "valor_incorrecto", "valor_sugerido", owner=_get_field("valores")
        ),
        _has_invalid_type("'VARCHAR'", "status"),
        _has_invalid_type("'OBJECT'", "valores"),
        _has_invalid_array("tags_config"),
        _HAS_INVALID_ACTIVE_FLAG,
    ),
    "request": _rejection_reason(
        ("id_pedimento", "titulo"),
        _has_invalid_string(
            "id_pedimento",
            *_REQUEST_STRING_FIELDS,
            *_REQUEST_DATE_FIELDS,
            "status",
            "fec_status",
        ),
        _has_invalid_array("usuarios_involucrados"),
        _has_invalid_array("tags_pedimento"),
        _HAS_INVALID_ACTIVE_FLAG,
    ),
    "rule": _rejection_reason(
        ("id_incidencia", "nombre_funcion", "severidad"),
        _has_invalid_string(
            "id_incidencia", *_RULE_STRING_FIELDS, "tags_config", "status", "fec_status"
        ),
        _HAS_INVALID_ACTIVE_FLAG,
    ),
    "user": _rejection_reason(
        ("id_usuario", "nombre_completo"),
        _has_invalid_string(
            "id_usuario", *_USER_STRING_FIELDS, "rol_jerarquico", "status", "fec_status"
        ),
        _has_invalid_array(
            "responsabilidades",
            f"""json_type(item) <> 'OBJECT' OR {_has_invalid_string(*_SCOPE_COLUMNS, owner="item")}
            OR {_has_invalid_type("'BOOLEAN'", "es_principal", owner="item")}""",
        ),
        _HAS_INVALID_ACTIVE_FLAG,
    ),
    "comment": _rejection_reason(
        ("id_pedimento", "id_usuario_emisor", "texto"),
        _has_invalid_string(
            "id_comentario", "id_pedimento", "id_usuario_emisor", "texto", "fec_hora"
        ),
    ),
}

_CALLS = (
    f"SELECT *, {_PARSED_DOCUMENT} AS doc FROM (SELECT DISTINCT * FROM register_calls)"
)

REGISTER_CALL_VALIDATION = " UNION ALL ".join(
    f"""SELECT call_id, entity, verb, reason IS NULL AS valid, reason FROM (
        SELECT *, {reason_expr} AS reason FROM ({_CALLS})
        WHERE entity = '{entity}' AND verb IN ('create', 'update'))"""
    for entity, reason_expr in _REJECTION_REASONS.items()
)

_REGISTERS = {
    "incident": ("incidents", "id_bitacora"),
    "request": ("work_requests", "id_pedimento"),
    "rule": ("quality_rules", "id_incidencia"),
    "user": ("staff_users", "id_usuario"),
}


def _call_outcomes_sql(entity: str) -> str:
    table, key = _REGISTERS[entity]
    return f"""
    WITH addressed AS MATERIALIZED (
        SELECT *, verb <> 'delete' AND {_REJECTION_REASONS[entity]} IS NOT NULL AS is_invalid,
            CASE WHEN is_invalid THEN NULL WHEN verb = 'create' THEN {_as_string(_get_field(key))}
                ELSE target_id END AS record_key
        FROM ({_CALLS}) WHERE entity = '{entity}' AND verb IN ('create', 'update', 'delete')
    ), placed AS (
        SELECT *, EXISTS (FROM {table} WHERE {key} = this.record_key) OR EXISTS (
            FROM addressed earlier WHERE earlier.verb = 'create'
                AND earlier.record_key = this.record_key
                AND (earlier.received_at, earlier.call_id) < (this.received_at, this.call_id)
        ) AS key_exists
        FROM addressed this
    )
    SELECT *, CASE WHEN is_invalid THEN 'invalid'
        WHEN verb = 'create' AND key_exists AND entity <> 'user' THEN 'exists'
        WHEN verb <> 'create' AND NOT key_exists THEN 'not_found' ELSE 'applied' END AS outcome
    FROM placed
    """


REGISTER_CALL_OUTCOMES = " UNION ALL ".join(
    f"SELECT call_id, entity, verb, record_key, outcome FROM ({_call_outcomes_sql(entity)})"
    for entity in _REGISTERS
)


def _apply_calls_sql(
    entity: str, output_columns: str, upsert_columns: str, soft_delete_columns: str
) -> str:
    """Build SQL for the latest version of each record, with any later soft delete applied."""
    table, key = _REGISTERS[entity]
    is_latest = f"""row_number() OVER (PARTITION BY {key}
        ORDER BY received_at DESC NULLS LAST, call_id DESC) = 1"""
    return f"""
    WITH applied AS (
        SELECT *, record_key AS {key} FROM ({_call_outcomes_sql(entity)}) WHERE outcome = 'applied'
    ), versions AS (
        SELECT * EXCLUDE (received_at, call_id) FROM (
            SELECT {key}, received_at, call_id, {upsert_columns} FROM applied WHERE verb <> 'delete'
            UNION ALL BY NAME FROM {table})
        QUALIFY {is_latest}
    ), deletes AS (
        SELECT {key}, received_at FROM (FROM applied QUALIFY {is_latest}) WHERE verb = 'delete'
    )
    SELECT {output_columns} FROM (
        FROM versions ANTI JOIN deletes USING ({key})
        UNION ALL BY NAME
        SELECT versions.* REPLACE (false AS activo, {soft_delete_columns})
        FROM versions JOIN deletes USING ({key}))
    """


_ACTIVE_FLAG = _as_boolean(_coalesce(_get_field("activo"), _TRUE))
_BODY_STATUS = _as_string(_coalesce(_get_field("status"), _json_literal('"DETECTADA"')))

_SUBMITTED_INCIDENT = f"""
    {_INCIDENT_STRING_COLUMNS}, {_string_columns("severidad")}, {_VALUE_PAIR}, {_BODY_STATUS} AS status,
    CASE WHEN verb = 'create' AND coalesce({_as_string(_get_field("fec_deteccion"))}, '') = '' THEN received_at
        ELSE {_as_timestamp(_get_field("fec_deteccion"))} END AS fec_deteccion,
    {_string_columns("fase_proceso", default=_json_literal('"MIT_VALIDACION"'))},
    {_as_string_array(_coalesce(_get_field("tags_config"), _EMPTY_LIST))} AS tags_config, {_ACTIVE_FLAG} AS activo"""

CONFORM_RECORDS = f"""
SELECT call_id, {FLAT_INCIDENT_COLUMNS} FROM (
    SELECT call_id, {_string_columns("id_bitacora")}, {_SUBMITTED_INCIDENT},
        {_as_timestamp(_get_field("fec_actualizacion"))} AS fec_actualizacion
    FROM ({_CALLS})
    WHERE entity = 'incident' AND verb IN ('create', 'update') AND {_REJECTION_REASONS["incident"]} IS NULL)
"""

INCIDENT_REGISTER_APPLY = _apply_calls_sql(
    "incident",
    FLAT_INCIDENT_COLUMNS,
    f"{_SUBMITTED_INCIDENT}, received_at AS fec_actualizacion",
    "'CERRADA-MANUAL' AS status, received_at AS fec_actualizacion",
)

REQUEST_REGISTER_APPLY = _apply_calls_sql(
    "request",
    FLAT_REQUEST_COLUMNS,
    f"""{_string_columns(*_REQUEST_STRING_FIELDS, default=_EMPTY_TEXT)},
    {_string_columns("status", default=_json_literal('"SOLICITADO"'))},
    {", ".join(f"{_parse_temporal(_get_field(name), _ISO_DATE_PATTERN, 'DATE')} AS {name}" for name in _REQUEST_DATE_FIELDS)},
    {_as_string_array(_coalesce(_get_field("usuarios_involucrados"), _EMPTY_LIST))} AS usuarios_involucrados,
    {_as_string_array(_coalesce(_get_field("tags_pedimento"), _EMPTY_LIST))} AS tags_pedimento,
    {_ACTIVE_FLAG} AS activo, received_at AS fec_status""",
    "'CANCELADO' AS status, received_at AS fec_status",
)

RULE_REGISTER_APPLY = _apply_calls_sql(
    "rule",
    FLAT_RULE_COLUMNS,
    f"""{_string_columns(*_RULE_STRING_FIELDS, "tags_config")}, verb = 'create' OR {_ACTIVE_FLAG} AS activo,
    CASE WHEN verb = 'create' OR {_ACTIVE_FLAG} THEN 'ACTIVO' ELSE 'INACTIVO' END AS status,
    (SELECT vigencia FROM quality_rules stored WHERE stored.id_incidencia = record_key) AS vigencia,
    received_at AS fec_status""",
    "'INACTIVO' AS status, received_at AS fec_status",
)

_RESPONSIBILITY_DEFAULTS = {
    "linea_negocio": _json_literal('"General"'),
    "ramo": _json_literal('"General"'),
    "subramo": _EMPTY_TEXT,
    "cve_producto": _EMPTY_TEXT,
    "es_principal": _json_literal("false"),
}

USER_REGISTER_APPLY = _apply_calls_sql(
    "user",
    FLAT_USER_COLUMNS,
    f"""{_string_columns(*_USER_STRING_FIELDS, default=_EMPTY_TEXT)},
    {_string_columns("rol_jerarquico", default=_json_literal('"ANALISTA"'))},
    {_string_columns("status", default=_json_literal('"ACTIVO"'))},
    {_parse_responsibilities(_RESPONSIBILITY_DEFAULTS)} AS responsabilidades,
    {_ACTIVE_FLAG} AS activo, received_at AS fec_status""",
    "received_at AS fec_status",
)

# The comment log without comment IDs, because the library generates them for new comments.
COMMENTS_WITHOUT_IDS = f"""
SELECT 'stored' AS origin, id_comentario AS source_id, * EXCLUDE (id_comentario)
FROM request_comments
UNION ALL
SELECT 'new', call_id::VARCHAR, {_string_columns("id_pedimento", "id_usuario_emisor", "texto")},
    received_at
FROM ({_CALLS})
WHERE entity = 'comment' AND verb = 'create' AND {_REJECTION_REASONS["comment"]} IS NULL
    AND {strip_whitespace(_as_string(_get_field("texto")))} <> ''
"""

USER_SCOPE_EDIT = f"""
WITH RECURSIVE edits AS MATERIALIZED (
    SELECT target_id,
        row_number() OVER (PARTITION BY target_id ORDER BY received_at, call_id) AS turn,
        struct_pack({", ".join(f"{name} := coalesce({_as_string(_get_field(name))}, '')" for name in _SCOPE_COLUMNS)},
            es_principal := false) AS duty,
        verb = 'add' AND duty['linea_negocio'] <> '' AND duty['ramo'] <> '' AS adds,
        CASE WHEN verb = 'remove' AND json_type({_get_field("pos")}) IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST({_get_field("pos")} AS INT) END AS pos
    FROM ({_CALLS}) WHERE entity = 'scope'
), lists AS (
    SELECT id_usuario, coalesce(responsabilidades, []) AS held, 0::BIGINT AS done,
        0::BIGINT AS edits_applied
    FROM staff_users
    UNION ALL
    SELECT id_usuario,
        CASE WHEN adds THEN list_append(held, duty)
            ELSE list_filter(held, lambda kept, place: place - 1 IS DISTINCT FROM pos) END,
        turn, edits_applied + coalesce(adds OR (pos >= 0 AND pos < len(held)), false)::INT
    FROM lists JOIN edits ON target_id = id_usuario AND turn = done + 1
)
SELECT id_usuario, {_format_responsibilities("held")} AS duties, edits_applied
FROM lists QUALIFY done = max(done) OVER (PARTITION BY id_usuario)
"""


def _status_intervals_sql(call_filter: str) -> str:
    return f"""
    WITH entries AS (
        SELECT id_bitacora, status, fec_actualizacion AS valid_from, 0 AS turn FROM incidents
        UNION ALL
        SELECT record_key, CASE WHEN verb = 'delete' THEN 'CERRADA-MANUAL' ELSE {_BODY_STATUS} END,
            received_at, row_number() OVER (ORDER BY received_at, call_id)
        FROM ({_call_outcomes_sql("incident")}) WHERE outcome = 'applied' AND {call_filter}
    ), openers AS (
        FROM entries WINDOW trail AS (PARTITION BY id_bitacora ORDER BY turn)
        QUALIFY row_number() OVER trail = 1 OR status IS DISTINCT FROM lag(status) OVER trail
    )
    SELECT id_bitacora, (row_number() OVER spells)::INT AS spell_no, status, valid_from,
        lead(valid_from) OVER spells AS valid_to, lead(turn) OVER spells IS NULL AS is_current
    FROM openers WINDOW spells AS (PARTITION BY id_bitacora ORDER BY turn)
    """


INCIDENT_STATUS_HISTORY = _status_intervals_sql("true")

STATUS_CHANGE_STAMP = f"""
SELECT id_bitacora, status, valid_from AS status_time, (spell_no - 1)::BIGINT AS status_changes
FROM ({_status_intervals_sql("verb = 'update' AND record_key IN (SELECT id_bitacora FROM incidents)")})
WHERE is_current
"""

_LAST_FOLIO = """(SELECT coalesce(max(TRY_CAST(split_part(id_pedimento, '-', 3) AS BIGINT)), 0)
    FROM work_requests WHERE starts_with(id_pedimento, 'PED-' || folio_year || '-')
        AND regexp_full_match(id_pedimento, 'PED-[0-9]+-[0-9]{1,18}'))"""

NEXT_FOLIO = f"""
SELECT *, printf('PED-%d-%03d', folio_year, last_folio + 1) AS next_id
FROM (SELECT folio_year, {_LAST_FOLIO} AS last_folio
    FROM (VALUES (2022), (2023), (2024), (2025)) years(folio_year))
"""

ASSIGN_FOLIOS = f"""
SELECT *, printf('PED-%d-%03d', folio_year, folio) AS id_pedimento
FROM (
    SELECT call_id, folio_year,
        {_LAST_FOLIO} + row_number() OVER (PARTITION BY folio_year ORDER BY received_at, call_id)
            AS folio
    FROM (SELECT DISTINCT call_id, received_at, year(received_at)::INT AS folio_year
        FROM register_calls WHERE entity = 'draft'))
"""
