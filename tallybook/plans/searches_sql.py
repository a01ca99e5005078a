"""DuckDB SQL equivalents of `plans.searches`."""

from tallybook.plans.common_sql import PRIORITY, DISPLAY_STATUS, count_where


def _contains_sql(substring: str, expr: str) -> str:
    return f"contains(lower({expr}), lower('{substring}'))"


def _concat_contains_sql(substring: str, array_expr: str) -> str:
    return _contains_sql(substring, f"list_aggregate({array_expr}, 'string_agg', ' ')")


def _any_contains_sql(substring: str, array_expr: str) -> str:
    return f"len(list_filter({array_expr}, lambda text: {_contains_sql(substring, 'text')})) > 0"


def _responsibility_values_sql(field: str) -> str:
    return f"[duty.{field} FOR duty IN responsabilidades]"


def _found(table: str, columns: str, searches: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS search_name, {columns} FROM {table} WHERE {condition}"
        for name, condition in searches.items()
    )


_INCIDENT_SEARCH_FIELDS = (
    "list_concat([id_bitacora, poliza_id_nk, descripcion_error], tags_config)"
)
_INCIDENT_COLUMNS = "id_bitacora, poliza_id_nk, severidad, status"

_INCIDENT_SEARCHES = {
    "accent": f"{_concat_contains_sql('MIGRACIÓN', _INCIDENT_SEARCH_FIELDS)} AND linea_negocio = 'Personas'",
    "across": f"{_concat_contains_sql('-01 rfc', _INCIDENT_SEARCH_FIELDS)} AND {_contains_sql('-120-', 'poliza_id_nk')}",
    "literal": f"{_concat_contains_sql('100%', _INCIDENT_SEARCH_FIELDS)} AND severidad = 'ALTA' AND status = 'ATENDIDA'",
}
_INCIDENT_FILTERS = {
    "tag": f"{_any_contains_sql('#URGENTE', _INCIDENT_SEARCH_FIELDS)} AND severidad = 'ALTA'",
    "policy": f"{_any_contains_sql('rfc', _INCIDENT_SEARCH_FIELDS)} AND {_contains_sql('9999001', 'poliza_id_nk')}",
    "plain": "status = 'DETECTADA' AND linea_negocio = 'Daños'",
    "across": _any_contains_sql("-01 rfc", _INCIDENT_SEARCH_FIELDS),
}

_REQUEST_SEARCH_FIELDS = (
    "list_concat([id_pedimento, titulo, id_responsable], tags_pedimento)"
)
_REQUEST_FILTER_FIELDS = "list_concat([titulo, id_pedimento], tags_pedimento)"

_REQUEST_SEARCHES = {
    "across": _concat_contains_sql("CALIDAD #", _REQUEST_SEARCH_FIELDS),
    "children": "id_pedimento_padre = 'PED-2022-001'",
    "owner": "id_responsable = '@guardia.calidad' AND linea_negocio = 'Personas'",
    "waiting": "status = 'SOLICITADO' AND ramo = 'VIDA'",
}
_REQUEST_FILTERS = {
    "text": f"{_any_contains_sql('MIGRACIÓN', _REQUEST_FILTER_FIELDS)} AND linea_negocio = 'Personas'",
    "parent": f"{_contains_sql('ped-2023', 'id_pedimento_padre')} AND ramo = 'VIDA'",
    "owner": f"{_contains_sql('GUARDIA', 'id_responsable')} AND status = 'FINALIZADO'",
}

_RULE_SEARCH_FIELDS = "[id_incidencia, nombre_funcion, tags_config]"

_RULE_SEARCHES = {
    "active": f"{_concat_contains_sql('FN_RFC', _RULE_SEARCH_FIELDS)} AND status = 'ACTIVO'",
    "across": f"{_concat_contains_sql('rango #', _RULE_SEARCH_FIELDS)} AND status = 'INACTIVO'",
    "any_status": "severidad = 'ALTA' AND ramo = 'VIDA'",
}
_RULE_FILTERS = {
    "anywhere": f"{_contains_sql('AUDITORÍA', 'to_json(quality_rules)')} AND linea_producto = 'Personas'",
    "key_name": "activo IS NOT TRUE",
    "scope": f"""ramo = 'VIDA' AND severidad = 'ALTA'
        AND {_contains_sql("R", "subramo")} AND {_contains_sql("v", "cve_producto")}""",
}

_USER_FILTERS = {
    "anywhere": f"{_contains_sql('DAÑOS', 'to_json(staff_users)')} AND activo",
    "team": f"rol_jerarquico = 'ANALISTA' AND {_contains_sql('EL', 'id_reporta_a')}",
    "mixed": f"""list_contains({_responsibility_values_sql("linea_negocio")}, 'Personas')
        AND list_contains({_responsibility_values_sql("ramo")}, 'AUTOS')""",
    "product": f"""{_any_contains_sql("indiv", _responsibility_values_sql("subramo"))}
        AND {_any_contains_sql("-2", _responsibility_values_sql("cve_producto"))}""",
}

INCIDENT_SEARCH = f"""
SELECT search_name, id_bitacora,
    row_number() OVER (PARTITION BY search_name ORDER BY {PRIORITY}, id_bitacora) AS pos,
    poliza_id_nk, severidad, status
FROM ({_found("incidents", _INCIDENT_COLUMNS, _INCIDENT_SEARCHES)})
"""
INCIDENT_FILTER = _found("incidents", _INCIDENT_COLUMNS, _INCIDENT_FILTERS)
REQUEST_SEARCH = _found(
    "work_requests", "id_pedimento, titulo, id_responsable, status", _REQUEST_SEARCHES
)
REQUEST_FILTER = _found(
    "work_requests",
    "id_pedimento, id_pedimento_padre, id_responsable, status",
    _REQUEST_FILTERS,
)
RULE_SEARCH = _found(
    "quality_rules", "id_incidencia, nombre_funcion, severidad, status", _RULE_SEARCHES
)
RULE_FILTER = _found(
    "quality_rules",
    f"id_incidencia, nombre_funcion, severidad, {DISPLAY_STATUS} AS shown_status",
    _RULE_FILTERS,
)
USER_FILTER = _found(
    "staff_users",
    f"id_usuario, rol_jerarquico, id_reporta_a, {DISPLAY_STATUS} AS shown_status",
    _USER_FILTERS,
)

MATCH_COUNT = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, '{name}' AS search_name, {count_where(condition)} AS matched,
        count(*) AS total FROM {table}"""
    for entity, table, filters in (
        ("incident", "incidents", _INCIDENT_FILTERS),
        ("request", "work_requests", _REQUEST_FILTERS),
        ("rule", "quality_rules", _RULE_FILTERS),
        ("user", "staff_users", _USER_FILTERS),
    )
    for name, condition in filters.items()
)
