"""DuckDB reference queries for `plans.loads`."""

from tallybook.plans.common_sql import IS_VALID_PERIOD, count_where

_LOCAL_TIME = "timezone('America/Mexico_City', timezone('UTC', loaded_at))"

CLOSE_CALENDAR = f"""
SELECT period, tabla, load_no, {_LOCAL_TIME} AS started_local,
    strftime(started_local, '%Y%m') AS calendar_period,
    started_local::DATE = last_day(started_local) AS is_month_end,
    last_day(started_local) + INTERVAL 23 HOUR AS prepare_at,
    last_day(started_local) + INTERVAL 32 HOUR AS validate_at
FROM (SELECT period, tabla, load_no, min(loaded_at) AS loaded_at FROM landed_rows GROUP BY ALL)
"""

_DEADLINE = "try_strptime(period, '%Y%m') + INTERVAL 1 MONTH + INTERVAL 8 HOUR"

LOAD_DIAGNOSTICS = f"""
SELECT period, tabla, count(*) AS total_rows, count(DISTINCT load_no) AS loads,
    {count_where("load_no <> latest")} AS superseded_rows,
    count(DISTINCT record_id) AS distinct_records,
    {count_where("record_id IS NULL")} AS unidentified_rows,
    total_rows - distinct_records - unidentified_rows AS repeated_rows,
    {count_where(f"{IS_VALID_PERIOD} AND {_LOCAL_TIME} > {_DEADLINE}")} AS late_rows
FROM (SELECT *, max(load_no) OVER (PARTITION BY period, tabla) AS latest FROM landed_rows)
GROUP BY period, tabla
"""

_EXACT_COUNTS = """count(*) AS total_rows, count(DISTINCT nullif(poliza_id_nk, '')) AS policies,
    count(DISTINCT nullif(rfc, '')) AS tax_ids"""

# Exact counts, used to check the plan's approximate distinct counts.
LANDED_DISTINCT_EXACT = f"""
SELECT false AS is_total, period, {_EXACT_COUNTS} FROM landed_rows GROUP BY period
UNION ALL SELECT true, '', {_EXACT_COUNTS} FROM landed_rows
"""
