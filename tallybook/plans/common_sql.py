"""SQL fragments shared by the DuckDB reference queries that the plans are tested against.

The queries favor readability over performance and share no code with the operators.
"""

NOW = "TIMESTAMP '2024-02-15 12:00:00'"
TODAY = "DATE '2024-02-15'"
IS_VALID_PERIOD = "regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')"
MONTH_NUMBER = "(TRY_CAST(period[1:4] AS INT) * 12 + TRY_CAST(period[5:6] AS INT))"

IS_OPEN = "(activo AND status IN ('DETECTADA', 'EN_PEDIMENTO'))"
IS_OPEN_HIGH_SEVERITY = f"({IS_OPEN} AND severidad = 'ALTA')"
IS_RESOLVED = "(status IN ('ATENDIDA', 'CERRADA-REPROCESO'))"
IS_ACTIVE_REQUEST = "(status IS NULL OR status NOT IN ('FINALIZADO', 'CANCELADO'))"
DISPLAY_STATUS = "(CASE WHEN activo THEN 'ACTIVO' ELSE 'INACTIVO' END)"
PRIORITY = """(CASE severidad WHEN 'ALTA' THEN 0 WHEN 'MEDIA' THEN 1 WHEN 'BAJA' THEN 2
    WHEN 'ADVERTENCIA' THEN 3 ELSE 99 END)"""


def strip_whitespace(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def join_list(list_expr: str, separator: str) -> str:
    """Build an expression that joins a list in order, treating null elements as ''.

    A null list evaluates to null.
    """
    elements = f"list_transform({list_expr}, lambda piece: coalesce(piece, ''))"
    joined = f"coalesce(array_to_string({elements}, '{separator}'), '')"
    return f"(CASE WHEN {list_expr} IS NOT NULL THEN {joined} END)"


def count_where(condition: str) -> str:
    """Build an aggregate expression that counts the rows matching `condition`."""
    return f"count(*) FILTER (WHERE {condition})"
