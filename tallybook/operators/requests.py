"""Transformations for work requests and their parent-child hierarchy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.numbers import null_to_zero, page_number
from tallybook.functions.states import has_status, incident_is_blocking
from tallybook.functions.text import is_filled, concat_sorted, null_to_empty
from tallybook.operators.forest import BROKEN, CYCLE, ROOT, PathAggregate, Forest
from tallybook.operators.joins import salted_lookup_join, union_all
from tallybook.operators.ordering import with_position
from tallybook.scratch import materialize
from tallybook.vocabulary import BLOCKED, FINISHED

KEY_COL = "id_pedimento"
PARENT_COL = "id_pedimento_padre"
CHILDREN_PER_PAGE = 10_000

# The timeline reports only these two progress percentages.
FINISHED_PROGRESS, UNFINISHED_PROGRESS = 100, 40


def get_root_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that have no parent."""
    return requests.where(~is_filled(PARENT_COL))


def escalation_date() -> Column:
    """Return the request's escalation date, falling back to its end date."""
    return F.coalesce("fec_escala", "fec_fin")


def fill_escalation_dates(requests: DataFrame) -> DataFrame:
    """Fill null escalation dates with the end date and flag the filled rows as `defaulted`."""
    is_defaulted = F.isnull("fec_escala") & F.isnotnull("fec_fin")
    return requests.withColumns(
        {"defaulted": is_defaulted, "fec_escala": escalation_date()}
    )


def build_timeline(requests: DataFrame) -> DataFrame:
    """Return one Gantt chart row per request."""
    progress = F.when(has_status(FINISHED), FINISHED_PROGRESS).otherwise(
        UNFINISHED_PROGRESS
    )
    return requests.select(
        KEY_COL,
        "titulo",
        "fec_inicio",
        "fec_fin",
        null_to_empty(PARENT_COL).alias("dependency"),
        progress.alias("progress"),
        has_status(BLOCKED).alias("blocked"),
    )


def paginate_children(
    requests: DataFrame, page_size: int = CHILDREN_PER_PAGE
) -> DataFrame:
    """Split each parent's child ids into numbered pages to keep the row size bounded."""
    edges = requests.where(is_filled(PARENT_COL)).select(
        F.col(PARENT_COL).alias("parent_id"), KEY_COL
    )
    return (
        with_position(edges, ["parent_id"], [KEY_COL])
        .groupBy("parent_id", page_number("pos", page_size).alias("page_no"))
        .agg(
            F.count("*").alias("child_count"),
            concat_sorted(KEY_COL, [KEY_COL], ",").alias("children"),
        )
    )


def group_children_by_parent(
    requests: DataFrame, page_size: int = CHILDREN_PER_PAGE
) -> DataFrame:
    """Return one row per parent id with its child ids in one string, which must fit in 2 GB.

    `paginate_children` sorts and concatenates the ids; only the final page merge runs in one task.
    """
    existing_ids = requests.select(
        F.col(KEY_COL).alias("parent_id"), F.lit(True).alias("known")
    )
    return (
        paginate_children(requests, page_size)
        .groupBy("parent_id")
        .agg(
            F.sum("child_count").alias("child_count"),
            concat_sorted("children", ["page_no"], ",").alias("children"),
        )
        .join(existing_ids, "parent_id", "left")
        .select(
            "parent_id",
            F.isnotnull("known").alias("parent_exists"),
            "child_count",
            "children",
        )
    )


def find_outside_parent_dates(requests: DataFrame) -> DataFrame:
    """Return the subtasks that start before or end after their direct parent."""
    parent_dates = {
        "parent_inicio": F.col("fec_inicio"),
        "parent_fin": F.col("fec_fin"),
    }
    return (
        _join_parent(
            requests.select(KEY_COL, PARENT_COL, "fec_inicio", "fec_fin"),
            parent_dates,
            "inner",
        )
        .withColumns(
            {
                "starts_early": (
                    F.col("fec_inicio") < F.col("parent_inicio")
                ).eqNullSafe(True),
                "ends_late": (F.col("fec_fin") > F.col("parent_fin")).eqNullSafe(True),
            }
        )
        .where(F.col("starts_early") | F.col("ends_late"))
    )


def inherit_scope(requests: DataFrame) -> DataFrame:
    """Copy the direct parent's business line and branch to each subtask and flag it `inherited`."""
    inherited_cols = ("linea_negocio", "ramo")
    scope = F.struct(*[null_to_empty(name).alias(name) for name in inherited_cols])
    return (
        _join_parent(requests, {"parent_scope": scope}, "left")
        .withColumns(
            {name: F.coalesce(f"parent_scope.{name}", name) for name in inherited_cols}
        )
        .withColumn("inherited", F.isnotnull("parent_scope"))
        .drop("parent_scope")
    )


def find_matches_and_ancestors(requests: DataFrame, condition: Column) -> DataFrame:
    """Return matching requests and their ancestors, with the `distance` to the nearest match."""
    ancestors = Forest.resolve(requests, KEY_COL, PARENT_COL).ancestors(
        _select_ids(requests.where(condition))
    )
    return requests.join(
        ancestors.select(F.col("id").alias(KEY_COL), F.col("distance").cast("int")),
        KEY_COL,
    )


def build_outline(requests: DataFrame, collapsed: Column | None = None) -> DataFrame:
    """List each tree in pre-order, with `root_id`, `depth`, `path`, `pos` and `has_children`.

    A request that matches `collapsed` is listed without its descendants. Orphans, cycles and their
    descendants belong to no tree; use `find_broken_links` to list them.
    """
    nodes = _resolve_outline(
        requests, collapsed, path=PathAggregate(F.array(KEY_COL), F.concat)
    ).nodes
    return _sort_preorder(nodes.where(F.col("ending") == ROOT)).select(
        KEY_COL,
        "root_id",
        "depth",
        F.array_join("path", "/").alias("path"),
        "pos",
        "has_children",
    )


def build_board(
    requests: DataFrame, condition: Column, collapsed: Column | None = None
) -> DataFrame:
    """Return the outline of matching requests and their ancestors, joined to their timeline rows.

    The forest is resolved using only ids and flags. Paths are built for visible requests only.
    """
    match_flag = PathAggregate(
        condition.eqNullSafe(True), lambda ancestor, descendant: descendant
    )
    forest = _resolve_outline(requests, collapsed, is_match=match_flag)
    matched_nodes = forest.nodes.where((F.col("ending") == ROOT) & F.col("is_match"))
    visible_ids = (
        forest.lineages(matched_nodes).select(F.col("ancestor").alias("id")).distinct()
    )
    root_first_lineage = F.sort_array(
        F.collect_list(F.struct("distance", "ancestor")), asc=False
    )
    paths = (
        forest.lineages(visible_ids)
        .groupBy("id")
        .agg(root_first_lineage["ancestor"].alias("path"))
    )
    outline = _sort_preorder(
        materialize(paths.join(forest.nodes, "id")), F.col("is_match")
    ).select(KEY_COL, "root_id", "depth", "pos", "is_match", "has_children")
    return outline.join(build_timeline(requests), KEY_COL)


def find_broken_links(requests: DataFrame) -> DataFrame:
    """Return requests whose parent chain is broken or cyclic, with the id where that occurs."""
    forest = Forest.resolve(requests, KEY_COL, PARENT_COL)
    is_broken = F.col("ending") == BROKEN
    problem = (
        F.when(is_broken & (F.col("depth") == 0), "orphan")
        .when(is_broken, "below_orphan")
        .when(F.col("on_cycle"), "cycle")
        .otherwise("below_cycle")
    )
    return (
        forest.nodes.where(F.col("ending").isin(BROKEN, CYCLE))
        .join(forest.cycle_members().withColumn("on_cycle", F.lit(True)), "id", "left")
        .select(
            F.col("id").alias(KEY_COL),
            problem.alias("problem"),
            F.col("anchor").alias("anchor_id"),
        )
    )


def compute_subtree_totals(
    requests: DataFrame, incidents: DataFrame, comments: DataFrame
) -> DataFrame:
    """Roll up progress, dates, blocking incidents and comments for each request in a rooted tree."""
    one = F.lit(1)
    facts = union_all(
        [
            requests.select(
                F.col(KEY_COL).alias("id"),
                one.alias("subtree_size"),
                has_status(FINISHED).cast("int").alias("finished"),
                has_status(BLOCKED).cast("int").alias("blocked"),
                F.col("fec_inicio").alias("first_start"),
                F.col("fec_fin").alias("last_end"),
            ),
            incidents.where(incident_is_blocking()).select(
                F.col("id_pedimento_ref").alias("id"), one.alias("open_high")
            ),
            comments.select(F.col(KEY_COL).alias("id"), one.alias("comment_count")),
        ]
    )
    aggregates = dict.fromkeys(facts.columns[1:], F.sum) | {
        "first_start": F.min,
        "last_end": F.max,
    }
    forest = Forest.resolve(requests, KEY_COL, PARENT_COL)
    return (
        forest.roll_up(facts, aggregates)
        .join(forest.nodes.where(F.col("ending") == ROOT), "id", "left_semi")
        .withColumns(
            {name: null_to_zero(name) for name in ("open_high", "comment_count")}
        )
        .withColumnRenamed("id", KEY_COL)
    )


def _select_ids(requests: DataFrame) -> DataFrame:
    return requests.select(F.col(KEY_COL).alias("id"))


def _join_parent(
    requests: DataFrame, parent_cols: dict[str, Column], how: str
) -> DataFrame:
    parents = requests.where(is_filled(KEY_COL)).select(
        F.col(KEY_COL).alias(PARENT_COL),
        *[column.alias(name) for name, column in parent_cols.items()],
    )
    return salted_lookup_join(requests, parents, [PARENT_COL], how).select(
        *requests.columns, *parent_cols
    )


def _resolve_outline(
    requests: DataFrame, collapsed: Column | None, **path_aggregates: PathAggregate
) -> Forest:
    is_collapsed = (
        F.lit(0) if collapsed is None else null_to_zero(collapsed.cast("int"))
    )
    path_aggregates |= {
        "collapsed_on_path": PathAggregate(
            is_collapsed, lambda ancestor, descendant: ancestor + descendant
        ),
        "collapsed_itself": PathAggregate(
            is_collapsed, lambda ancestor, descendant: descendant
        ),
    }
    return Forest.resolve(requests, KEY_COL, PARENT_COL, path_aggregates)


def _sort_preorder(nodes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Number visible nodes by id path, which sorts in pre-order: parent, then each child subtree."""
    parent_ids = nodes.select(
        F.try_element_at("path", F.lit(-2)).alias("id")
    ).distinct()
    visible_nodes = (
        nodes.where(F.col("collapsed_on_path") == F.col("collapsed_itself"))
        .join(parent_ids.withColumn("is_parent", F.lit(True)), "id", "left")
        .select(
            F.col("id").alias(KEY_COL),
            F.col("anchor").alias("root_id"),
            F.col("depth").cast("int"),
            "path",
            F.isnotnull("is_parent").alias("has_children"),
            *extra_cols,
        )
    )
    return with_position(visible_nodes, ["root_id"], ["path"])
