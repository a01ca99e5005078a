"""DuckDB reference queries for `plans.indicators`."""

from tallybook.plans.common_sql import (
    IS_ACTIVE_REQUEST,
    MONTH_NUMBER,
    IS_OPEN,
    IS_OPEN_HIGH_SEVERITY,
    IS_RESOLVED,
    TODAY,
    count_where,
)

_RESOLUTION_DAYS = "(epoch_us(fec_actualizacion) - epoch_us(fec_deteccion)) / 86400e6"

_TILE_METRICS = f"""
    {count_where(f"kind = 'request' AND {IS_ACTIVE_REQUEST}")} AS active_requests,
    {count_where(f"{IS_ACTIVE_REQUEST} AND fec_escala <= {TODAY}")} AS critical_requests,
    {count_where(IS_OPEN_HIGH_SEVERITY)} AS open_high,
    avg({_RESOLUTION_DAYS}) FILTER (WHERE {IS_RESOLVED} AND strftime(fec_actualizacion, '%Y%m') = '202402')
        AS attention_days,
    avg(({IS_RESOLVED} IS TRUE)::INT) FILTER (WHERE strftime(fec_deteccion, '%Y%m') = '202402')
        AS remediation_rate
"""

_REQUESTS_AND_INCIDENTS = """(SELECT 'request' AS kind, * FROM work_requests
    UNION ALL BY NAME SELECT 'incident' AS kind, * FROM incidents)"""

DASHBOARD_HEADLINE_REFRESH = f"""
SELECT false AS is_total, coalesce(linea_negocio, '') AS linea_negocio, {_TILE_METRICS}
FROM {_REQUESTS_AND_INCIDENTS} GROUP BY 2
UNION ALL SELECT true, '', {_TILE_METRICS} FROM {_REQUESTS_AND_INCIDENTS}
"""

DASHBOARD_SCOPE_REFRESH = f"""
WITH chosen AS (
    SELECT * REPLACE (
        CASE WHEN 'L' IN filters THEN coalesce(linea_negocio, '') ELSE '*' END AS linea_negocio,
        CASE WHEN 'R' IN filters THEN coalesce(ramo, '') ELSE '*' END AS ramo,
        CASE WHEN 'S' IN filters THEN coalesce(sub_ramo, subramo, '') ELSE '*' END AS sub_ramo,
        CASE WHEN 'C' IN filters THEN coalesce(cve_producto, '') ELSE '*' END AS cve_producto)
    FROM (
        SELECT *, unnest(string_split(',L,R,RS,C,LR,LRS,LC,RC,RSC,LRC,LRSC', ',')) AS filters
        FROM {_REQUESTS_AND_INCIDENTS} UNION ALL BY NAME SELECT '' AS filters)
), tiles AS (
    SELECT filters, linea_negocio, ramo, sub_ramo, cve_producto, {_TILE_METRICS},
        avg({_RESOLUTION_DAYS}) FILTER (WHERE {IS_RESOLVED} AND strftime(fec_actualizacion, '%Y%m') = '202401')
            AS january
    FROM chosen GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (january, remediation_rate), attention_days - january AS attention_change,
    remediation_rate
FROM tiles
"""

KPI_ATTENTION_TIME = f"""
SELECT *, mean_days - min(mean_days)
    OVER (ORDER BY {MONTH_NUMBER} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS change_days
FROM (
    SELECT strftime(fec_actualizacion, '%Y%m') AS period, count(*) AS resolved,
        avg({_RESOLUTION_DAYS}) AS mean_days
    FROM incidents WHERE {IS_RESOLVED} AND {_RESOLUTION_DAYS} IS NOT NULL GROUP BY period)
"""

# Sorted resolution times, used to check the plan's approximate quantiles.
ATTENTION_DURATIONS = f"""
SELECT coalesce(severidad, '') AS severidad, list_sort(list({_RESOLUTION_DAYS})) AS durations
FROM incidents WHERE {IS_RESOLVED} AND {_RESOLUTION_DAYS} IS NOT NULL GROUP BY 1
"""

KPI_REMEDIATION_RATE = f"""
SELECT strftime(fec_deteccion, '%Y%m') AS period, count(*) AS detected,
    {count_where(IS_RESOLVED)} AS resolved, resolved / detected AS remediation_rate
FROM incidents WHERE fec_deteccion IS NOT NULL GROUP BY period
"""

KPI_DISTRIBUTION = """
SELECT chart, coalesce(stored, '') AS category, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY chart) AS share
FROM (SELECT 'incidents_by_branch' AS chart, ramo AS stored FROM incidents
    UNION ALL SELECT 'incidents_by_phase', fase_proceso FROM incidents
    UNION ALL SELECT 'requests_by_status', status FROM work_requests)
GROUP BY chart, category
"""

KPI_OWNER_WORKLOAD = f"""
SELECT coalesce(id_responsable, usuario_atencion, '') AS owner_id,
    coalesce(linea_negocio, '') AS linea_negocio,
    {count_where("kind = 'request'")} AS requests, {count_where(IS_OPEN_HIGH_SEVERITY)} AS open_high,
    max(coalesce(fec_status, fec_actualizacion)) AS last_activity,
    CASE WHEN {count_where("kind = 'request' AND status = 'BLOQUEADO'")} > 0 THEN 'Bloqueado'
        WHEN open_high > 0 THEN 'En Alerta' ELSE 'Al día' END AS state
FROM {_REQUESTS_AND_INCIDENTS} GROUP BY 1, 2
"""

_SCOPE_AT_LEVEL = ", ".join(
    f"CASE WHEN scope_level > {level} THEN coalesce({col_name}, '') ELSE '*' END AS {col_name}"
    for level, col_name in enumerate(
        ("linea_negocio", "ramo", "sub_ramo", "cve_producto")
    )
)

KPI_SCOPE_ROLLUP = f"""
SELECT scope_level, {_SCOPE_AT_LEVEL}, count(*) AS incident_count, {count_where(IS_OPEN)} AS open_count,
    {count_where(IS_OPEN_HIGH_SEVERITY)} AS open_high, {count_where(IS_RESOLVED)} AS resolved,
    count(DISTINCT nullif(poliza_id_nk, '')) AS policies
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS scope_level FROM incidents) GROUP BY 1, 2, 3, 4, 5
"""

INCIDENT_BACKLOG_DAILY = f"""
WITH lives AS (
    SELECT CASE WHEN severidad IN ('ALTA', 'MEDIA', 'BAJA', 'ADVERTENCIA') THEN severidad
            ELSE 'OTRA' END AS severity,
        fec_deteccion::DATE AS opens,
        CASE WHEN status IN ('ATENDIDA', 'CERRADA-REPROCESO', 'CERRADA-MANUAL')
            THEN greatest(opens, fec_actualizacion::DATE) END AS closes
    FROM incidents WHERE fec_deteccion IS NOT NULL
), calendar AS (
    SELECT day::DATE AS report_date,
        unnest(['ALTA', 'MEDIA', 'BAJA', 'ADVERTENCIA', 'OTRA']) AS severity
    FROM generate_series(DATE '2023-02-01', {TODAY}, INTERVAL 1 DAY) days(day)
)
SELECT report_date, severity, {count_where("opens = report_date")} AS opened,
    {count_where("closes = report_date")} AS closed,
    {count_where("opens <= report_date AND (closes IS NULL OR closes > report_date)")} AS backlog
FROM calendar LEFT JOIN lives USING (severity) GROUP BY report_date, severity
"""

# Incidents that the severity model must score, with their ground-truth labels for evaluation.
UNSEEN_INCIDENTS = """
SELECT id_bitacora,
    CASE WHEN severidad IN ('ALTA', 'MEDIA', 'BAJA', 'ADVERTENCIA') THEN severidad END AS actual
FROM incidents WHERE actual IS NULL OR (fec_deteccion < DATE '2023-12-01') IS NOT TRUE
"""
