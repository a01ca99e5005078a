"""DuckDB reference queries for `plans.closing`."""

from tallybook.plans.common_sql import NOW, IS_VALID_PERIOD, count_where
from tallybook.plans.ledger_sql import LEDGER_SUMMARY, LEDGER_TOTALS
from tallybook.plans.manifests_sql import (
    COUNTED_DECLARATIONS,
    LATEST_DECLARATION,
    RECONCILE_STATUS,
    table_counts_sql,
)

_DIFFERENCE_FITS_BIGINT = "abs(unloaded::HUGEINT - copied) <= 9223372036854775807"

LEDGER_PREPARE_PERIODS = f"""
SELECT period, 'insumos_' || period AS schema_name, count(tabla) = 0 AS created,
    count(tabla) AS ledger_rows
FROM (SELECT period FROM landed_tables UNION SELECT period FROM control_ledger
    UNION SELECT '202402')
LEFT JOIN control_ledger USING (period)
WHERE {IS_VALID_PERIOD} GROUP BY period
"""


def merged_ledger_sql(updates_sql: str, extra_columns: str = "outcome") -> str:
    """Build a query for the ledger with `updates_sql` upserted, also selecting `extra_columns`."""
    return f"""
    WITH winners AS ({updates_sql}), merged AS (
        SELECT *, 'updated' AS outcome FROM winners
            SEMI JOIN control_ledger USING (period, database, tabla)
        UNION ALL BY NAME SELECT *, 'inserted' AS outcome FROM winners
            ANTI JOIN control_ledger USING (period, database, tabla)
        UNION ALL BY NAME SELECT *, 'kept' AS outcome FROM control_ledger
            ANTI JOIN winners USING (period, database, tabla)
    )
    SELECT period, database, tabla, unloaded, copied, unloaded - copied AS diferencia, estatus,
        fecha_ejecucion, run_id, observaciones, {extra_columns}
    FROM merged
    """


def reconciled_ledger_sql(run_time_expr: str, extra_columns: str = "outcome") -> str:
    """Build `merged_ledger_sql` for the reconciled manifests, timestamped with `run_time_expr`."""
    updates_sql = f"""
        SELECT *, CASE WHEN unloaded = copied THEN 'OK' ELSE 'DISCREPANCIA' END AS estatus,
            {run_time_expr} AS fecha_ejecucion, 'run_20240215_120000' AS run_id
        FROM ({COUNTED_DECLARATIONS})
        WHERE length(database) <= 100 AND length(tabla) <= 200 AND {_DIFFERENCE_FITS_BIGINT}
        QUALIFY {LATEST_DECLARATION}
    """
    return merged_ledger_sql(updates_sql, extra_columns)


MONTHLY_RECONCILIATION = (
    f"SELECT * EXCLUDE (outcome) FROM ({reconciled_ledger_sql(NOW)})"
)

MONTHLY_CLOSE = f"""
SELECT period, {LEDGER_TOTALS}, {count_where("outcome <> 'kept'")} AS rows_written,
    tablas_discrepancia > 0 AS alerted
FROM ({reconciled_ledger_sql(NOW)}) FULL JOIN ({LEDGER_PREPARE_PERIODS}) USING (period)
GROUP BY period
"""

# A shared filename prefix assigns the selected files to the requested period and preserves
# their sort order.
STATED_MONTH_CLOSE = f"""
WITH manifest_lines AS (
    SELECT * REPLACE ('control_202310_' || source_file AS source_file) FROM (
        FROM main.manifest_lines
        QUALIFY CASE regexp_extract(source_file, '^control_([0-9]{{4}}(0[1-9]|1[0-2]))[_.]', 1)
            WHEN '202310' THEN true
            WHEN '' THEN strftime(min(arrived_at) OVER (PARTITION BY source_file), '%Y%m')
                = '202311' END)
)
SELECT *, period = '202310' AND unloaded <> copied AS alerted
FROM ({reconciled_ledger_sql(NOW, "source_file[16:] AS source_file")})
"""

# All alert fields except the message text.
ALERT_FIGURES = f"""
SELECT period, total_tablas, tablas_discrepancia, total_diferencia,
    'avisos@seguros.example' AS sender, 'origen@seguros.example' AS recipient,
    'calidad@seguros.example' AS cc
FROM ({LEDGER_SUMMARY}) WHERE NOT is_total AND tablas_discrepancia > 0
"""

PURGE_AND_REVERIFY = f"""
WITH loaded AS (
    SELECT period, tabla, load_no, max(load_no) OVER (PARTITION BY period, tabla) AS latest
    FROM landed_rows
), kept AS (FROM loaded WHERE load_no = latest),
reloaded AS (
    SELECT period, tabla, {count_where("load_no < latest")} AS purged_rows
    FROM loaded WHERE latest > 1 GROUP BY ALL
)
SELECT period, database, tabla, unloaded, earlier.copied AS copied_before,
    coalesce(later.copied, 0) AS copied_after,
    TRY_CAST(unloaded::HUGEINT - copied_after AS BIGINT) AS diferencia,
    CASE WHEN unloaded = copied_after THEN 'OK' ELSE 'DISCREPANCIA' END AS estatus, purged_rows,
    unloaded <> copied_before AND unloaded = copied_after AS cleared
FROM ({RECONCILE_STATUS}) earlier JOIN reloaded USING (period, tabla)
LEFT JOIN ({table_counts_sql("kept")}) later USING (period, tabla)
"""

CHECKED_SUBMISSIONS = f"""
SELECT *, nullif(concat_ws(',',
    CASE WHEN period IS NULL OR NOT {IS_VALID_PERIOD} THEN 'period' END,
    CASE WHEN database IS NULL OR length(database) > 100 THEN 'database' END,
    CASE WHEN tabla IS NULL OR length(tabla) > 200 THEN 'tabla' END,
    CASE WHEN length(run_id) > 200 THEN 'run_id' END,
    CASE WHEN estatus NOT IN ('PENDIENTE', 'OK', 'DISCREPANCIA') THEN 'estatus' END,
    CASE WHEN NOT {_DIFFERENCE_FITS_BIGINT} THEN 'diferencia' END), '') AS reasons
FROM (
    SELECT DISTINCT * REPLACE (
        coalesce(unloaded, 0) AS unloaded, coalesce(copied, 0) AS copied,
        coalesce(estatus, 'PENDIENTE') AS estatus,
        coalesce(fecha_ejecucion, {NOW}) AS fecha_ejecucion)
    FROM ledger_submissions)
"""

LEDGER_CONSTRAINTS = f"""
SELECT submission_id, reasons IS NULL AS accepted, reasons, unloaded, copied,
    (CASE WHEN accepted THEN unloaded::HUGEINT - copied END)::BIGINT AS diferencia,
    CASE WHEN accepted THEN estatus ELSE 'DISCREPANCIA' END AS estatus, fecha_ejecucion
FROM ({CHECKED_SUBMISSIONS})
"""

LEDGER_UPSERT = merged_ledger_sql(f"""
    FROM ({CHECKED_SUBMISSIONS}) WHERE reasons IS NULL
    QUALIFY row_number() OVER (PARTITION BY period, database, tabla
        ORDER BY fecha_ejecucion DESC, submission_id DESC) = 1
""")
