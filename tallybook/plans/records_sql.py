"""DuckDB SQL equivalents of the queries in `plans.records`."""

from tallybook.plans.common_sql import (
    NOW,
    IS_OPEN,
    PRIORITY,
    join_list,
    strip_whitespace,
)

INCIDENTS_BY_SEVERITY = f"""
SELECT id_bitacora, severidad, {PRIORITY} AS priority,
    row_number() OVER (ORDER BY {PRIORITY}, id_bitacora) AS pos
FROM incidents
"""

INCIDENT_AGE = f"""
SELECT id_bitacora, status, fec_deteccion,
    coalesce(date_sub('day', fec_deteccion, {NOW}), 0) AS age_days
FROM incidents
"""

INCIDENT_REPEATS = """
SELECT id_bitacora,
    first_value(id_bitacora) OVER (finding ORDER BY fec_deteccion NULLS LAST, id_bitacora)
        AS first_id,
    count(*) OVER finding AS group_size
FROM incidents WHERE poliza_id_nk <> ''
WINDOW finding AS (
    PARTITION BY poliza_id_nk, valores.valor_incorrecto, lower(trim(descripcion_error, ' ')))
QUALIFY id_bitacora <> first_id
"""


def incident_routing_sql(incidents_relation: str) -> str:
    """Return SQL that computes each incident's `candidates` count and `proposed_owner`."""
    return f"""
    WITH duties AS (
        SELECT id_usuario, duty.linea_negocio AS line, duty.ramo AS branch,
            nullif(duty.subramo, '') AS sub, nullif(duty.cve_producto, '') AS product,
            duty.es_principal IS TRUE AS is_principal
        FROM (SELECT id_usuario, unnest(responsabilidades) AS duty FROM staff_users WHERE activo)
        WHERE line <> '' AND branch <> ''
    )
    SELECT id_bitacora, count(DISTINCT id_usuario) AS candidates,
        first(id_usuario ORDER BY (sub IS NULL)::INT + (product IS NULL)::INT, is_principal DESC,
            id_usuario) AS proposed_owner
    FROM {incidents_relation} LEFT JOIN duties ON line = linea_negocio AND branch = ramo
        AND (sub IS NULL OR sub = sub_ramo) AND (product IS NULL OR product = cve_producto)
    GROUP BY id_bitacora
    """


INCIDENT_ROUTING = incident_routing_sql(
    f"(FROM incidents WHERE {IS_OPEN} AND coalesce(usuario_atencion, '') = '')"
)

COMMENT_THREAD = """
SELECT id_comentario, id_pedimento,
    row_number() OVER (PARTITION BY id_pedimento ORDER BY fec_hora NULLS FIRST, id_comentario)
        AS pos,
    id_usuario_emisor, fec_hora, texto
FROM request_comments WHERE id_pedimento <> ''
"""

TAGS_NORMALIZE = f"""
SELECT entity, record_key, len(pieces)::INT AS tag_count, {join_list("pieces", ", ")} AS tags
FROM (
    SELECT *, [{strip_whitespace("tag")} FOR tag IN string_split(coalesce(typed, ''), ',')
        IF {strip_whitespace("tag")} <> ''] AS pieces
    FROM (SELECT 'rule' AS entity, id_incidencia AS record_key, tags_config AS typed
        FROM quality_rules
        UNION ALL SELECT 'user', id_usuario, tags FROM staff_users))
"""

USER_VALIDATE = """
SELECT id_usuario, 'bad_id' AS reason FROM staff_users
    WHERE NOT regexp_full_match(id_usuario, '[A-Za-z0-9._@-]+')
UNION ALL SELECT id_usuario, 'no_name' FROM staff_users WHERE coalesce(nombre_completo, '') = ''
UNION ALL SELECT id_usuario, 'bad_email' FROM staff_users
    WHERE correo_electronico <> '' AND (
        NOT regexp_full_match(correo_electronico,
            '[A-Za-z0-9.!#$%&''*+/=?^_`{|}~-]+@[A-Za-z0-9.-]+')
        OR len(list_filter(string_split(split_part(correo_electronico, '@', 2), '.'), lambda part:
            length(part) NOT BETWEEN 1 AND 63 OR part LIKE '-%' OR part LIKE '%-')) > 0)
UNION ALL SELECT id_usuario, 'no_responsibility' FROM staff_users
    WHERE coalesce(len(responsabilidades), 0) = 0
UNION ALL SELECT DISTINCT id_usuario, 'incomplete_responsibility'
    FROM (SELECT id_usuario, unnest(responsabilidades) AS duty FROM staff_users)
    WHERE coalesce(duty.linea_negocio, '') = '' OR coalesce(duty.ramo, '') = ''
"""

USER_SCOPE_SUMMARY = """
SELECT id_usuario, coalesce(len(responsabilidades), 0)::INT AS duty_count,
    CASE duty_count WHEN 0 THEN 'Sin asignar' WHEN 1 THEN coalesce(responsabilidades[1].ramo, '')
        ELSE concat(responsabilidades[1].ramo, ' +', duty_count - 1) END AS scope_label
FROM staff_users
"""

_REQUEST_IDS = "SELECT id_pedimento FROM work_requests"
_USER_IDS = "SELECT id_usuario FROM staff_users"
_POLICY_IDS = "SELECT poliza_id_nk FROM landed_rows WHERE poliza_id_nk IS NOT NULL"
_FOREIGN_KEYS = {
    "incident_request": ("id_bitacora, id_pedimento_ref FROM incidents", _REQUEST_IDS),
    "request_parent": (
        "id_pedimento, id_pedimento_padre FROM work_requests",
        _REQUEST_IDS,
    ),
    "comment_request": (
        "id_comentario, id_pedimento FROM request_comments",
        _REQUEST_IDS,
    ),
    "incident_owner": ("id_bitacora, usuario_atencion FROM incidents", _USER_IDS),
    "request_owner": ("id_pedimento, id_responsable FROM work_requests", _USER_IDS),
    "request_participant": (
        "id_pedimento, unnest(usuarios_involucrados) FROM work_requests",
        _USER_IDS,
    ),
    "comment_author": (
        "id_comentario, id_usuario_emisor FROM request_comments",
        _USER_IDS,
    ),
    "user_manager": ("id_usuario, id_reporta_a FROM staff_users", _USER_IDS),
    "incident_policy": ("id_bitacora, poliza_id_nk FROM incidents", _POLICY_IDS),
}

REFERENCE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{fk_name}' AS link, missing_id, count(DISTINCT record) AS records,
        min(record) AS first_record
    FROM (SELECT {source_sql}) links(record, missing_id)
    WHERE missing_id <> '' AND missing_id NOT IN ({target_ids_sql}) GROUP BY missing_id"""
    for fk_name, (source_sql, target_ids_sql) in _FOREIGN_KEYS.items()
)
