"""DuckDB reference queries for `plans.ledger`."""

from tallybook.plans.common_sql import MONTH_NUMBER, IS_VALID_PERIOD, count_where

LEDGER_TOTALS = f"""
    count(unloaded) AS total_tablas,
    {count_where("unloaded = copied")} AS tablas_ok,
    {count_where("unloaded <> copied")} AS tablas_discrepancia,
    coalesce(sum(unloaded), 0)::BIGINT AS total_unloaded,
    coalesce(sum(copied), 0)::BIGINT AS total_copied,
    coalesce(sum(unloaded) - sum(copied), 0)::BIGINT AS total_diferencia
"""

LEDGER_SUMMARY = f"""
SELECT false AS is_total, period, {LEDGER_TOTALS} FROM control_ledger GROUP BY period
UNION ALL SELECT true, '', {LEDGER_TOTALS} FROM control_ledger
"""

DISCREPANCIES_RANKED = """
SELECT period,
    row_number() OVER (PARTITION BY period ORDER BY abs(unloaded - copied) DESC, tabla, database)
        AS pos,
    database, tabla, unloaded, copied, unloaded - copied AS diferencia,
    estatus, fecha_ejecucion, observaciones
FROM control_ledger WHERE unloaded <> copied
"""


def _format_text_line(database: str, table: str, *count_cells: str) -> str:
    left_aligned = [
        f"{cell} || repeat(' ', {width} - length({cell}))"
        for cell, width in ((database, 15), (table, 35))
    ]
    right_aligned = [
        f"repeat(' ', 12 - length({cell})) || {cell}" for cell in count_cells
    ]
    return " || ' ' || ".join(left_aligned + right_aligned)


def _format_thousands(count: str) -> str:
    return f"format('{{:,}}', {count})"


def _escape_html(expr: str) -> str:
    return f"""replace(replace(replace(replace(replace({expr},
        '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')"""


_HEADING = _format_text_line(
    "'Database'", "'Tabla'", "'Unloaded'", "'Copied'", "'Diferencia'"
)
_ROW = _format_text_line(
    "database", "tabla", *map(_format_thousands, ("unloaded", "copied", "diferencia"))
)

REPORT_TEXT = f"""
WITH ranked AS ({DISCREPANCIES_RANKED}),
sizes AS (SELECT period, count(*) AS n FROM ranked GROUP BY period)
SELECT period, pos + 3 AS line_no, {_ROW} AS line_text FROM ranked
UNION ALL SELECT period, 2, {_HEADING} FROM sizes
UNION ALL SELECT period, unnest([1, 3, n + 4]), repeat('-', 90) FROM sizes
"""

# Cell values and colors of the HTML report, without the markup.
HTML_CELLS = f"""
SELECT period, pos,
    CASE WHEN pos % 2 = 1 THEN '#fff8f8' ELSE '#ffffff' END AS row_color,
    CASE WHEN unloaded > copied THEN '#cc0000' ELSE '#ff6600' END AS diff_color,
    {_escape_html("database")} AS database_cell, {_escape_html("tabla")} AS tabla_cell,
    {_format_thousands("unloaded")} AS unloaded_cell, {_format_thousands("copied")} AS copied_cell,
    {_format_thousands("diferencia")} AS diff_cell, {_escape_html("coalesce(observaciones, '')")} AS note_cell
FROM ({DISCREPANCIES_RANKED})
"""

DISCREPANCY_STREAKS = f"""
WITH RECURSIVE bad AS (
    SELECT database, tabla, period, {MONTH_NUMBER} AS month, unloaded::HUGEINT - copied AS gap
    FROM control_ledger WHERE unloaded <> copied AND {IS_VALID_PERIOD}
), streak AS (
    SELECT *, period AS first_period FROM bad
    WHERE (database, tabla, month - 1) NOT IN (SELECT (database, tabla, month) FROM bad)
    UNION ALL
    SELECT bad.*, first_period FROM streak JOIN bad
        ON (bad.database, bad.tabla, bad.month) = (streak.database, streak.tabla, streak.month + 1)
)
SELECT database, tabla, first_period, max(period) AS last_period, count(*)::INT AS month_count,
    sum(greatest(gap, 0))::BIGINT AS missing_rows, sum(greatest(-gap, 0))::BIGINT AS surplus_rows
FROM streak GROUP BY database, tabla, first_period
"""

LOAD_VOLUME_FORECAST = f"""
WITH points AS (
    SELECT database, tabla, {MONTH_NUMBER} - (2024 * 12 + 2) AS x,
        min(unloaded) OVER (PARTITION BY database, tabla) AS base, unloaded - base AS y
    FROM control_ledger WHERE estatus <> 'PENDIENTE' AND {IS_VALID_PERIOD}
), lines AS (
    SELECT database, tabla, count(*) AS month_count, regr_slope(y, x) AS slope,
        regr_intercept(y, x) AS intercept
    FROM points GROUP BY ALL HAVING count(*) >= 6
)
SELECT database, tabla, month_count, slope AS monthly_growth, base + intercept AS expected_unloaded,
    sqrt(sum(pow(y - intercept - slope * x, 2)) / (month_count - 2)) AS residual_sd
FROM points JOIN lines USING (database, tabla)
GROUP BY database, tabla, month_count, slope, intercept, base
"""
