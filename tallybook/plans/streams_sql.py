"""DuckDB SQL equivalents of the final results of `plans.streams`."""

from tallybook.plans.closing_sql import reconciled_ledger_sql
from tallybook.plans.quality_sql import checked_rows
from tallybook.plans.registers_sql import INCIDENT_REGISTER_APPLY

# The streaming ledger without run IDs, because they identify individual micro-batches.
LEDGER_BY_ARRIVAL = (
    f"SELECT * EXCLUDE (outcome, run_id) FROM ({reconciled_ledger_sql('arrived_at')})"
)

LANDED_COUNTS_STREAM = """
SELECT period, tabla, count(*) AS copied, max(load_no) AS latest_load,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM landed_rows GROUP BY period, tabla
"""

RULE_FINDINGS_STREAM = f"""
SELECT coalesce(strftime(loaded_at, '%Y-%m-%d'), '') AS load_day, id_incidencia, severidad,
    count(*) AS findings
FROM ({checked_rows("landed_rows")}) WHERE fails GROUP BY ALL
"""

INCIDENT_REGISTER_STREAM = INCIDENT_REGISTER_APPLY

REQUEST_ACTIVITY_STREAM = """
SELECT id_pedimento, count(*) OVER thread AS comment_count, id_comentario AS last_comment_id,
    id_usuario_emisor AS last_author, fec_hora AS last_at
FROM request_comments WHERE id_pedimento <> ''
WINDOW thread AS (PARTITION BY id_pedimento)
QUALIFY row_number() OVER (thread ORDER BY fec_hora DESC NULLS LAST, id_comentario DESC) = 1
"""
