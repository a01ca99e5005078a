"""DuckDB reference queries for `plans.hierarchy`. They traverse one level per iteration."""

from tallybook.plans.common_sql import (
    IS_ACTIVE_REQUEST,
    IS_OPEN_HIGH_SEVERITY,
    TODAY,
    count_where,
)


def _ancestor_paths_sql(table: str, key_col: str, parent_col: str) -> str:
    """Build a recursive query that pairs each record with itself and each of its ancestors.

    `start` is the record, `node` is the ancestor and `trail` is the path from `node` to `start`.
    """
    return f"""
    WITH RECURSIVE walks AS (
        SELECT {key_col} AS start, {key_col} AS node, nullif({parent_col}, '') AS next, [{key_col}] AS trail
        FROM {table}
        UNION ALL
        SELECT start, {key_col}, nullif({parent_col}, ''), list_prepend({key_col}, trail)
        FROM walks JOIN {table} ON {key_col} = next WHERE NOT list_contains(trail, next)
    )
    SELECT *, (len(trail) - 1)::INT AS steps FROM walks
    """


_REQUEST_ANCESTOR_PATHS = _ancestor_paths_sql(
    "work_requests", "id_pedimento", "id_pedimento_padre"
)
_USER_ANCESTOR_PATHS = _ancestor_paths_sql("staff_users", "id_usuario", "id_reporta_a")

REQUEST_ROOTS = """
SELECT id_pedimento, titulo, status FROM work_requests WHERE coalesce(id_pedimento_padre, '') = ''
"""

REQUEST_CHILDREN = """
SELECT id_pedimento_padre AS parent_id,
    id_pedimento_padre IN (SELECT id_pedimento FROM work_requests) AS parent_exists,
    count(*) AS child_count, string_agg(id_pedimento, ',' ORDER BY id_pedimento) AS children
FROM work_requests WHERE id_pedimento_padre <> '' GROUP BY id_pedimento_padre
"""

REQUEST_CHILDREN_PAGES = """
SELECT parent_id, page_no, count(*) AS child_count,
    string_agg(id_pedimento, ',' ORDER BY id_pedimento) AS children
FROM (
    SELECT id_pedimento, id_pedimento_padre AS parent_id,
        (row_number() OVER (PARTITION BY parent_id ORDER BY id_pedimento) + 49) // 50 AS page_no
    FROM work_requests WHERE id_pedimento_padre <> '')
GROUP BY parent_id, page_no
"""

REQUEST_ANCESTORS = f"""
SELECT id_pedimento, id_pedimento_padre, status, min(steps) AS distance
FROM ({_REQUEST_ANCESTOR_PATHS}) JOIN work_requests ON id_pedimento = node
WHERE start IN (SELECT id_pedimento FROM work_requests WHERE status = 'BLOQUEADO')
GROUP BY ALL
"""

REQUEST_TREE = f"""
SELECT start AS id_pedimento, node AS root_id, steps AS depth, array_to_string(trail, '/') AS path,
    row_number() OVER (PARTITION BY node ORDER BY trail) AS pos,
    EXISTS (FROM work_requests WHERE nullif(id_pedimento_padre, '') = start) AS has_children
FROM ({_REQUEST_ANCESTOR_PATHS}) WHERE next IS NULL
"""

REQUEST_TIMELINE = """
SELECT id_pedimento, titulo, fec_inicio, fec_fin, coalesce(id_pedimento_padre, '') AS dependency,
    CASE WHEN status = 'FINALIZADO' THEN 100 ELSE 40 END AS progress,
    status IS NOT DISTINCT FROM 'BLOQUEADO' AS blocked
FROM work_requests
"""

REQUEST_BOARD = f"""
WITH upward AS ({_REQUEST_ANCESTOR_PATHS}),
matches AS (
    SELECT id_pedimento FROM work_requests WHERE status = 'EN_PROCESO' AND len(list_filter(
        list_concat([titulo, id_pedimento], tags_pedimento),
        lambda text: text ILIKE '%cierre%')) > 0
), visible AS (SELECT DISTINCT node, next FROM upward WHERE start IN (FROM matches)),
hidden AS (
    SELECT start FROM upward JOIN work_requests ON id_pedimento = node
    WHERE steps > 0 AND status = 'CANCELADO'
)
SELECT id_pedimento, node AS root_id, steps AS depth,
    row_number() OVER (PARTITION BY node ORDER BY trail) AS pos,
    start IN (FROM matches) AS is_match,
    EXISTS (FROM visible WHERE visible.next = start) AS has_children,
    bars.* EXCLUDE (id_pedimento)
FROM upward JOIN ({REQUEST_TIMELINE}) bars ON id_pedimento = start
WHERE next IS NULL AND start IN (SELECT node FROM visible) AND start NOT IN (FROM hidden)
"""

REQUEST_INTERVAL_CHECK = """
SELECT child.id_pedimento, child.id_pedimento_padre, child.fec_inicio, child.fec_fin,
    parent.fec_inicio AS parent_inicio, parent.fec_fin AS parent_fin,
    (child.fec_inicio < parent.fec_inicio) IS TRUE AS starts_early,
    (child.fec_fin > parent.fec_fin) IS TRUE AS ends_late
FROM work_requests child
JOIN work_requests parent ON parent.id_pedimento = nullif(child.id_pedimento_padre, '')
WHERE starts_early OR ends_late
"""

REQUEST_INHERIT = """
SELECT child.id_pedimento, parent.id_pedimento IS NOT NULL AS inherited,
    CASE WHEN inherited THEN coalesce(parent.linea_negocio, '') ELSE child.linea_negocio END
        AS linea_negocio,
    CASE WHEN inherited THEN coalesce(parent.ramo, '') ELSE child.ramo END AS ramo
FROM work_requests child
LEFT JOIN work_requests parent ON parent.id_pedimento = nullif(child.id_pedimento_padre, '')
"""

ESCALATION_DEFAULT = """
SELECT id_pedimento, fec_fin, coalesce(fec_escala, fec_fin) AS fec_escala,
    work_requests.fec_escala IS NULL AND fec_fin IS NOT NULL AS defaulted
FROM work_requests
"""

REQUEST_LINK_AUDIT = f"""
SELECT start AS id_pedimento,
    CASE WHEN next = start THEN 'cycle' WHEN list_contains(trail, next) THEN 'below_cycle'
        WHEN steps = 0 THEN 'orphan' ELSE 'below_orphan' END AS problem,
    CASE WHEN list_contains(trail, next) THEN list_min(trail[:list_position(trail, next)])
        ELSE next END AS anchor_id
FROM (FROM ({_REQUEST_ANCESTOR_PATHS}) QUALIFY steps = max(steps) OVER (PARTITION BY start))
WHERE next IS NOT NULL
"""

REQUEST_SUBTREE_ROLLUP = f"""
WITH upward AS ({_REQUEST_ANCESTOR_PATHS}), own AS (
    SELECT *,
        (SELECT count(*) FROM incidents WHERE id_pedimento_ref = this.id_pedimento AND {IS_OPEN_HIGH_SEVERITY})
            AS blocking,
        (SELECT count(*) FROM request_comments WHERE id_pedimento = this.id_pedimento) AS comments
    FROM work_requests this
)
SELECT node AS id_pedimento, count(*) AS subtree_size,
    {count_where("status = 'FINALIZADO'")} AS finished, {count_where("status = 'BLOQUEADO'")} AS blocked,
    min(fec_inicio) AS first_start, max(fec_fin) AS last_end,
    sum(blocking)::BIGINT AS open_high, sum(comments)::BIGINT AS comment_count
FROM upward JOIN own ON own.id_pedimento = start
WHERE start IN (SELECT start FROM upward WHERE next IS NULL)
GROUP BY node
"""

USER_TEAM_ROLLUP = f"""
SELECT node AS id_usuario, count(*) AS team_size,
    sum((SELECT count(*) FROM work_requests
        WHERE id_responsable = start AND {IS_ACTIVE_REQUEST}))::BIGINT AS active_requests,
    sum((SELECT count(*) FROM incidents WHERE usuario_atencion = start AND {IS_OPEN_HIGH_SEVERITY}))::BIGINT
        AS open_high
FROM ({_USER_ANCESTOR_PATHS}) GROUP BY node
"""

REQUEST_ESCALATIONS = f"""
WITH managers AS (
    SELECT start, arg_min(node, steps) AS escalate_to, min(steps) AS hops
    FROM ({_USER_ANCESTOR_PATHS}) JOIN staff_users ON id_usuario = node
    WHERE steps > 0 AND activo GROUP BY start
)
SELECT id_pedimento, id_responsable, coalesce(fec_escala, fec_fin) AS due_on,
    ({TODAY} - due_on)::INT AS days_overdue, escalate_to, hops
FROM work_requests LEFT JOIN managers ON start = id_responsable
WHERE due_on <= {TODAY} AND {IS_ACTIVE_REQUEST}
"""
