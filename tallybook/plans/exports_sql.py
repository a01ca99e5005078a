"""DuckDB reference queries for `plans.exports`."""

from tallybook.plans.common_sql import NOW, DISPLAY_STATUS, join_list


def _nulls_to_empty(query: str) -> str:
    return f"SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ({query})"


EXPORT_INCIDENTS = _nulls_to_empty(f"""
    SELECT id_bitacora, poliza_id_nk AS poliza_nk, severidad, status,
        strftime(fec_actualizacion, '%Y-%m-%d %H:%M') AS fec_status,
        coalesce(date_sub('day', fec_deteccion, {NOW}), 0) AS antiguedad,
        linea_negocio AS linea, ramo, sub_ramo AS subramo, cve_producto AS producto,
        fase_proceso AS fase, valores.valor_incorrecto, valores.valor_sugerido,
        descripcion_error AS descripcion, {join_list("tags_config", "|")} AS tags
    FROM incidents
""")

EXPORT_REQUESTS = _nulls_to_empty(f"""
    SELECT id_pedimento AS id, titulo, id_pedimento_padre AS padre, id_responsable AS responsable,
        status, fec_inicio, fec_fin, linea_negocio AS linea, ramo, cve_producto AS producto,
        {join_list("usuarios_involucrados", ";")} AS involucrados,
        {join_list("tags_pedimento", "|")} AS tags
    FROM work_requests
""")

EXPORT_RULES = _nulls_to_empty(f"""
    SELECT id_incidencia AS id, nombre_funcion AS funcion, descripcion, severidad,
        linea_producto AS linea, ramo, subramo, cve_producto AS producto, tags_config AS tags,
        {DISPLAY_STATUS} AS status, strftime(fec_status, '%Y-%m-%dT%H:%M:%S') AS fecha_actualizacion
    FROM quality_rules WHERE linea_producto = 'Personas'
""")

_LINE_LABELS = """[concat('[', duty.linea_negocio, '-', duty.ramo, ']')
    FOR duty IN responsabilidades IF duty IS NOT NULL]"""

EXPORT_USERS = _nulls_to_empty(f"""
    SELECT id_usuario, nombre_completo AS nombre, correo_electronico AS email,
        rol_jerarquico AS rol, id_reporta_a AS reporta_a,
        {join_list(_LINE_LABELS, "; ")} AS lineas_asignadas, {DISPLAY_STATUS} AS status
    FROM staff_users
    WHERE list_contains([duty.linea_negocio FOR duty IN responsabilidades], 'Personas')
""")
