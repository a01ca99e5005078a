"""DuckDB SQL equivalents of the queries in `plans.quality`. Every rule is tried on every row."""

from tallybook.plans.common_sql import NOW, IS_OPEN, IS_OPEN_HIGH_SEVERITY, count_where
from tallybook.plans.records_sql import incident_routing_sql
from tallybook.plans.registers_sql import RULE_REGISTER_APPLY

_IS_RULE_ACTIVE = f"""
activo AND coalesce(vigencia.inicio <= {NOW}, true) AND coalesce(vigencia.fin >= {NOW}, true)
    AND nombre_funcion
        IN ('fn_rfc_longitud', 'fn_prima_positiva', 'fn_moneda_catalogo', 'fn_vigencia_orden')
"""
_ACTIVE_RULES = f"FROM quality_rules WHERE {_IS_RULE_ACTIVE}"


def checked_rows(rows_relation: str, catalog: str = "quality_rules") -> str:
    """Return SQL that joins each row to its applicable active rules and adds a `fails` flag."""
    return f"""
    SELECT landed.*, id_incidencia, severidad,
        CASE nombre_funcion WHEN 'fn_rfc_longitud' THEN length(rfc) BETWEEN 12 AND 13
            WHEN 'fn_prima_positiva' THEN prima > 0
            WHEN 'fn_moneda_catalogo' THEN moneda IN ('MXN', 'USD', 'UDI')
            ELSE NOT fec_fin < fec_inicio END IS NOT TRUE AS fails,
        CASE nombre_funcion WHEN 'fn_rfc_longitud' THEN rfc
            WHEN 'fn_prima_positiva' THEN prima::VARCHAR
            WHEN 'fn_moneda_catalogo' THEN moneda ELSE fec_fin::VARCHAR END AS valor_incorrecto
    FROM {rows_relation} landed JOIN (FROM {catalog} WHERE {_IS_RULE_ACTIVE}) running
        ON coalesce(running.linea_producto, '') IN ('', landed.linea_negocio)
        AND coalesce(running.ramo, '') IN ('', landed.ramo)
        AND coalesce(running.subramo, '') IN ('', landed.subramo)
        AND coalesce(running.cve_producto, '') IN ('', landed.cve_producto)
    """


RULES_APPLY = f"""
SELECT period, tabla, load_no, record_id, poliza_id_nk, id_incidencia, severidad, valor_incorrecto
FROM ({checked_rows("landed_rows")}) WHERE fails
"""

RULE_SCORECARD = f"""
SELECT period, id_incidencia, count(fails) AS checked_rows, {count_where("fails")} AS failed_rows,
    count(DISTINCT poliza_id_nk) FILTER (WHERE fails) AS failed_policies,
    failed_rows / nullif(checked_rows, 0) AS failure_rate
FROM (SELECT id_incidencia, unnest((SELECT list(DISTINCT period) FROM landed_rows)) AS period
    FROM ({_ACTIVE_RULES}))
LEFT JOIN ({checked_rows("landed_rows")}) USING (period, id_incidencia)
GROUP BY period, id_incidencia
"""

_CORRECTED_ROWS = """
WITH offers AS (
    SELECT poliza_id_nk AS policy, valores.valor_incorrecto AS wrong,
        valores.valor_sugerido AS suggested, id_bitacora
    FROM incidents WHERE activo AND descripcion_error ILIKE '%rfc%' AND suggested <> ''
    QUALIFY row_number() OVER (PARTITION BY policy, wrong
        ORDER BY fec_actualizacion DESC NULLS LAST, id_bitacora DESC) = 1
)
SELECT landed_rows.*, coalesce(suggested, rfc) AS new_rfc, id_bitacora
FROM landed_rows LEFT JOIN offers ON policy = poliza_id_nk AND wrong IS NOT DISTINCT FROM rfc
"""

CORRECTIONS_APPLY = f"""
SELECT period, tabla, load_no, record_id, poliza_id_nk, rfc AS old_rfc, new_rfc, id_bitacora
FROM ({_CORRECTED_ROWS}) WHERE new_rfc IS DISTINCT FROM rfc
"""

QUALITY_CYCLE = f"""
WITH original AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({_CORRECTED_ROWS})),
corrected AS (SELECT * REPLACE (new_rfc AS rfc) FROM original),
earlier AS (SELECT row_no FROM ({checked_rows("original")}) WHERE fails),
later AS (SELECT row_no, severidad FROM ({checked_rows("corrected")}) WHERE fails),
flagged AS (
    SELECT *, row_no IN (FROM earlier) AS failed_before,
        row_no IN (SELECT row_no FROM later) AS failed_after,
        row_no IN (SELECT row_no FROM later WHERE severidad = 'ALTA') AS held
    FROM original
)
SELECT period, tabla, count(*) AS total_rows, {count_where("failed_before")} AS failing_before,
    {count_where("new_rfc IS DISTINCT FROM rfc")} AS corrected_rows,
    {count_where("failed_after")} AS failing_after,
    {count_where("held")} AS held_rows, {count_where("NOT held")} AS published_rows
FROM flagged GROUP BY period, tabla
"""

# Grouped findings. The keys of new incidents are omitted because they are implementation-defined.
FINDING_GROUPS = f"""
SELECT *, known_incident IS NULL AS is_new FROM (
    SELECT *, (SELECT min(id_bitacora) FROM incidents
        WHERE {IS_OPEN} AND poliza_id_nk = found.poliza_id_nk
            AND coalesce(valores.valor_incorrecto, '') = found.valor_incorrecto) AS known_incident
    FROM (
        SELECT id_incidencia, poliza_id_nk, coalesce(valor_incorrecto, '') AS valor_incorrecto,
            severidad, count(*) AS findings, min(period) AS first_period, max(period) AS last_period
        FROM ({RULES_APPLY}) WHERE poliza_id_nk <> '' GROUP BY 1, 2, 3, 4) found)
"""

# New incidents. Their keys and descriptions are omitted because they are implementation-defined.
TRIAGED_FINDINGS = f"""
WITH scopes AS (
    SELECT id_incidencia, poliza_id_nk, coalesce(valor_incorrecto, '') AS valor_incorrecto,
        list_transform([linea_negocio, ramo, subramo, cve_producto], lambda x: coalesce(x, ''))
            AS scope,
        count(*) AS n
    FROM ({checked_rows("landed_rows")}) WHERE fails GROUP BY 1, 2, 3, 4
), opened AS MATERIALIZED (
    SELECT id_incidencia, poliza_id_nk, valor_incorrecto, severidad, findings,
        scope[1] AS linea_negocio, scope[2] AS ramo, scope[3] AS sub_ramo, scope[4] AS cve_producto,
        [id_incidencia, poliza_id_nk, valor_incorrecto] AS id_bitacora
    FROM ({FINDING_GROUPS}) JOIN scopes USING (id_incidencia, poliza_id_nk, valor_incorrecto)
    WHERE is_new
    QUALIFY row_number() OVER (PARTITION BY id_bitacora
        ORDER BY n DESC, len(list_filter(scope, lambda x: x = '')), scope) = 1
)
SELECT opened.* EXCLUDE (id_bitacora), candidates, proposed_owner AS usuario_atencion,
    'DETECTADA' AS status, 'MIT_VALIDACION' AS fase_proceso, {NOW} AS fec_deteccion
FROM opened JOIN ({incident_routing_sql("opened")}) USING (id_bitacora)
"""

RULE_CHANGE_IMPACT = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM landed_rows),
pending AS (
    SELECT *, {{'inicio': vigencia_inicio, 'fin': vigencia_fin}} AS vigencia
    FROM ({RULE_REGISTER_APPLY})
), flagged AS (
    SELECT *,
        row_no IN (SELECT row_no FROM ({checked_rows("numbered")})
            WHERE fails AND severidad = 'ALTA') AS earlier,
        row_no IN (SELECT row_no FROM ({checked_rows("numbered", "pending")})
            WHERE fails AND severidad = 'ALTA') AS later
    FROM numbered
)
SELECT period, coalesce(ramo, '') AS ramo, count(*) AS total_rows,
    {count_where("earlier")} AS held_before, {count_where("later")} AS held_after,
    {count_where("later AND NOT earlier")} AS newly_held, {count_where("earlier AND NOT later")} AS released,
    count(DISTINCT nullif(poliza_id_nk, '')) FILTER (WHERE earlier <> later) AS affected_policies
FROM flagged GROUP BY 1, 2
"""

INCIDENT_REPROCESS_CLOSE = f"""
WITH dated AS (
    SELECT *, (SELECT max(period) FROM landed_rows WHERE poliza_id_nk = incidents.poliza_id_nk)
        AS checked_period
    FROM incidents WHERE {IS_OPEN} AND descripcion_error ILIKE '%rfc%'
), counted AS (
    SELECT *, (SELECT count(*) FROM landed_rows
        WHERE poliza_id_nk = dated.poliza_id_nk AND period = checked_period
            AND coalesce(rfc, '') = coalesce(valores.valor_incorrecto, '')) AS rows_still_wrong
    FROM dated
)
SELECT id_bitacora, checked_period, rows_still_wrong,
    checked_period IS NOT NULL AND rows_still_wrong = 0 AS closed,
    CASE WHEN closed THEN 'CERRADA-REPROCESO' ELSE status END AS status,
    CASE WHEN closed THEN {NOW} ELSE fec_actualizacion END AS fec_actualizacion
FROM counted
"""

REPORTING_GATE = f"""
WITH blocking AS (
    SELECT id_bitacora, poliza_id_nk FROM incidents WHERE {IS_OPEN_HIGH_SEVERITY} AND poliza_id_nk <> ''
), landed AS (SELECT period, coalesce(ramo, '') AS ramo, poliza_id_nk FROM landed_rows),
volumes AS (
    SELECT period, ramo, count(*) AS total_rows, count(blocked.poliza_id_nk) AS blocked_rows,
        count(DISTINCT blocked.poliza_id_nk) AS blocked_policies
    FROM landed LEFT JOIN (SELECT DISTINCT poliza_id_nk FROM blocking) blocked USING (poliza_id_nk)
    GROUP BY period, ramo
), causes AS (
    SELECT period, ramo, count(id_bitacora) AS blocking_incidents
    FROM (SELECT DISTINCT * FROM landed) LEFT JOIN blocking USING (poliza_id_nk)
    GROUP BY period, ramo
)
SELECT *, blocked_rows = 0 AS can_report FROM volumes JOIN causes USING (period, ramo)
"""
