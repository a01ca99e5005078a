"""DuckDB reference queries for `plans.edits`."""

from tallybook.plans.common_sql import NOW, IS_OPEN, PRIORITY
from tallybook.plans.records_sql import INCIDENT_ROUTING
from tallybook.plans.registers_sql import (
    ARCHIVED_INCIDENTS,
    FLAT_INCIDENT_COLUMNS,
    FLAT_USER_COLUMNS,
    USER_DOCS_INGEST,
)

_INCIDENTS = f"(SELECT {FLAT_INCIDENT_COLUMNS} FROM incidents) stored"

INSERT_IF_ABSENT = f"""
FROM {_INCIDENTS} UNION ALL
SELECT * REPLACE (coalesce(fec_deteccion, {NOW}) AS fec_deteccion, {NOW} AS fec_actualizacion)
FROM (
    SELECT {FLAT_INCIDENT_COLUMNS} FROM ({ARCHIVED_INCIDENTS})
    WHERE id_bitacora <> '' AND has_values AND tags_config IS NOT NULL
        AND poliza_id_nk || severidad || descripcion_error || status || activo IS NOT NULL)
ANTI JOIN incidents USING (id_bitacora)
"""

REPLACE_BY_KEY = f"""
WITH archived AS (
    FROM ({USER_DOCS_INGEST})
    WHERE id_usuario <> '' AND nombre_completo || duties || activo IS NOT NULL
)
SELECT {FLAT_USER_COLUMNS} FROM staff_users ANTI JOIN archived USING (id_usuario)
UNION ALL SELECT * REPLACE ({NOW} AS fec_status) FROM archived
"""

UPDATE_BY_KEY = f"""
SELECT stored.* REPLACE (
    coalesce(proposed_owner, usuario_atencion) AS usuario_atencion,
    CASE WHEN proposed_owner IS NULL THEN fec_actualizacion ELSE {NOW} END AS fec_actualizacion)
FROM {_INCIDENTS} LEFT JOIN ({INCIDENT_ROUTING}) USING (id_bitacora)
"""

SOFT_DELETE = f"""
WITH repeats AS (
    FROM incidents WHERE {IS_OPEN} AND poliza_id_nk <> ''
    QUALIFY 1 < row_number() OVER (
        PARTITION BY poliza_id_nk, valores.valor_incorrecto, lower(trim(descripcion_error, ' '))
        ORDER BY {PRIORITY}, fec_deteccion NULLS LAST, id_bitacora)
)
FROM {_INCIDENTS} ANTI JOIN repeats USING (id_bitacora)
UNION ALL
SELECT * REPLACE ({NOW} AS fec_actualizacion, 'CERRADA-MANUAL' AS status, false AS activo)
FROM {_INCIDENTS} SEMI JOIN repeats USING (id_bitacora)
"""
