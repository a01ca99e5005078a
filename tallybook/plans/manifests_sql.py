"""DuckDB SQL equivalents of the queries in `plans.manifests`."""

from tallybook.plans.common_sql import (
    MONTH_NUMBER,
    NOW,
    IS_VALID_PERIOD,
    strip_whitespace,
    count_where,
)

_UNQUOTED_FIELD = """CASE WHEN starts_with(raw, '"')
    THEN replace(regexp_extract(raw, '^"(.*)"', 1), '""', '"') ELSE raw END"""

CLASSIFIED_LINES = f"""
WITH split AS (
    SELECT *,
        nullif(regexp_extract(source_file, '^control_([0-9]{{4}}(0[1-9]|1[0-2]))[_.]', 1), '')
            AS period,
        list_transform(
            regexp_extract_all(',' || {strip_whitespace("line_text")}, ',("([^"]|"")*"[^,]*|[^,]*)', 1),
            lambda raw: {strip_whitespace(_UNQUOTED_FIELD)}) AS fields
    FROM manifest_lines
), typed AS (
    SELECT *, fields[1] AS database, fields[2] AS tabla,
        regexp_full_match(replace(fields[3], ',', ''), '[+-]?[0-9]+(_[0-9]+)*') AS is_integer,
        CASE WHEN is_integer THEN TRY_CAST(translate(fields[3], ',_', '') AS BIGINT) ELSE 0 END
            AS unloaded
    FROM split
)
SELECT *,
    CASE WHEN NOT is_integer THEN 'not_integer' WHEN len(fields) > 3 THEN 'extra_fields' END
        AS warning,
    CASE WHEN line_no = 1 OR {strip_whitespace("line_text")} = '' OR lower(database) = 'database'
            THEN 'skipped'
        WHEN period IS NULL THEN 'no_period'
        WHEN len(fields) < 3 THEN 'too_few_fields'
        WHEN database = '' OR tabla = '' THEN 'skipped'
        WHEN unloaded IS NULL THEN 'count_out_of_range'
        ELSE 'parsed' END AS verdict
FROM typed
"""

_STRIPPED_LINE = (
    r"""regexp_replace(line_text, '[\x{FEFF}"\t-\r\x{85}\p{Z}]', '', 'g')"""
)

MANIFEST_SCAN = f"""
SELECT source_file, period,
    bool_or(line_no = 1 AND {_STRIPPED_LINE} ILIKE 'database,%') AS has_header,
    {count_where("line_no <> 1")} AS body_lines,
    {count_where("verdict = 'parsed'")} AS parsed,
    {count_where("verdict = 'skipped' AND line_no <> 1")} AS skipped,
    {count_where("verdict NOT IN ('parsed', 'skipped')")} AS rejected
FROM ({CLASSIFIED_LINES}) GROUP BY source_file, period
"""

MANIFEST_PARSE = f"""
SELECT source_file, line_no, arrived_at, period, database, tabla, unloaded, warning
FROM ({CLASSIFIED_LINES}) WHERE verdict = 'parsed'
"""

MANIFEST_REJECTS = f"""
SELECT source_file, line_no, line_text, verdict AS reason
FROM ({CLASSIFIED_LINES}) WHERE verdict NOT IN ('parsed', 'skipped')
"""

MANIFEST_REVISIONS = f"""
SELECT period, database, tabla, (row_number() OVER in_turn)::INT AS revision_no,
    source_file, arrived_at, previous_unloaded, unloaded
FROM (
    SELECT *, lag(unloaded) OVER (PARTITION BY period, database, tabla
        ORDER BY arrived_at, source_file, unloaded, line_no) AS previous_unloaded
    FROM ({MANIFEST_PARSE}))
WHERE previous_unloaded <> unloaded
WINDOW in_turn AS (PARTITION BY period, database, tabla
    ORDER BY arrived_at, source_file, unloaded, line_no)
"""

MANIFEST_COVERAGE_GAPS = f"""
WITH declared AS (SELECT period, tabla FROM ({MANIFEST_PARSE})),
landed AS (SELECT period, tabla FROM landed_tables WHERE {IS_VALID_PERIOD}),
seen AS (SELECT *, {MONTH_NUMBER} AS month FROM (FROM declared UNION FROM landed)),
expected AS (
    SELECT live.period, seen.tabla
    FROM seen JOIN (SELECT DISTINCT period, month FROM seen) live ON live.month = seen.month + 1
)
SELECT *, 'undeclared' AS gap FROM (FROM landed EXCEPT FROM declared)
UNION ALL SELECT *, 'not_landed' FROM (FROM declared EXCEPT FROM landed)
UNION ALL SELECT *, 'vanished' FROM (FROM expected EXCEPT SELECT period, tabla FROM seen)
"""


def table_counts_sql(rows_relation: str) -> str:
    """Return SQL that counts the landed rows in `rows_relation` for each catalog table."""
    return f"""
    SELECT period, tabla, CASE WHEN read_error IS NULL THEN coalesce(n, 0) ELSE 0 END AS copied,
        left(read_error, 200) AS error
    FROM landed_tables
    LEFT JOIN (SELECT period, tabla, count(*) AS n FROM {rows_relation} GROUP BY ALL) USING (period, tabla)
    """


TABLE_COUNTS = table_counts_sql("landed_rows")

COUNTED_DECLARATIONS = f"""
SELECT declared.*, coalesce(counts.copied, 0) AS copied,
    CASE WHEN counts.tabla IS NULL THEN 'not_found' WHEN error IS NOT NULL THEN 'count_error' END
        AS problem,
    CASE WHEN counts.tabla IS NULL THEN 'Tabla no encontrada en insumos_' || declared.period
        ELSE 'Error al contar: ' || error END AS observaciones
FROM ({MANIFEST_PARSE}) declared
LEFT JOIN ({TABLE_COUNTS}) counts
    ON counts.period = declared.period AND counts.tabla = declared.tabla
"""

RECONCILE_COUNTS = (
    f"SELECT * EXCLUDE (arrived_at, warning) FROM ({COUNTED_DECLARATIONS})"
)

LATEST_DECLARATION = """row_number() OVER (PARTITION BY period, database, tabla
    ORDER BY arrived_at DESC, source_file DESC, unloaded DESC) = 1"""

RECONCILE_STATUS = f"""
SELECT period, database, tabla, source_file, unloaded, copied,
    TRY_CAST(unloaded::HUGEINT - copied AS BIGINT) AS diferencia,
    CASE WHEN unloaded = copied THEN 'OK' ELSE 'DISCREPANCIA' END AS estatus, observaciones
FROM ({COUNTED_DECLARATIONS}) QUALIFY {LATEST_DECLARATION}
"""

PERIOD_STAMP = f"""
SELECT source_file, line_no, period, 'insumos_' || period AS schema_name,
    'run_20240215_120000' AS run_id, {NOW} AS fecha_ejecucion
FROM ({MANIFEST_PARSE})
"""
