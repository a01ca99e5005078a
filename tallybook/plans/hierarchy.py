"""Queries over the work request hierarchy and the user reporting hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.states import has_status
from tallybook.operators import requests, users
from tallybook.operators.search import request_filter
from tallybook.plans.settings import SNAPSHOT_RUN
from tallybook.run import Run
from tallybook.sources.dataset import Dataset
from tallybook.vocabulary import BLOCKED, CANCELLED, IN_PROGRESS


def request_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root requests, which can be selected as parents."""
    return requests.get_root_requests(_read_requests(spark, data_dir)).select(
        "id_pedimento", "titulo", "status"
    )


def request_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests by their direct parent."""
    return requests.group_children_by_parent(_read_requests(spark, data_dir))


def request_children_pages(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Paginate each parent's direct children, for child lists too large to fit in one row."""
    return requests.paginate_children(_read_requests(spark, data_dir), page_size)


def request_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocked requests and all their ancestors."""
    return requests.find_matches_and_ancestors(
        _read_requests(spark, data_dir), has_status(BLOCKED)
    ).select("id_pedimento", "id_pedimento_padre", "status", "distance")


def request_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all request trees with each node's depth, path and depth-first position."""
    return requests.build_outline(_read_requests(spark, data_dir))


def request_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gantt chart data for each request."""
    return requests.build_timeline(_read_requests(spark, data_dir))


def request_board(
    spark: SparkSession, data_dir: str, search_text: str = "cierre"
) -> DataFrame:
    """Build the planning board for in-progress requests that match `search_text`.

    Cancelled requests are collapsed, which hides their descendants.
    """
    match_condition = request_filter(search_text, status=IN_PROGRESS)
    return requests.build_board(
        _read_requests(spark, data_dir),
        match_condition,
        collapsed=has_status(CANCELLED),
    )


def request_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subtasks whose dates fall outside their parent's date range."""
    return requests.find_outside_parent_dates(_read_requests(spark, data_dir))


def request_inherit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with the business line and branch inherited from its parent."""
    scopes_df = _read_requests(spark, data_dir).select(
        requests.KEY_COL, requests.PARENT_COL, "linea_negocio", "ramo"
    )
    return requests.inherit_scope(scopes_df).select(
        "id_pedimento", "inherited", "linea_negocio", "ramo"
    )


def escalation_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's escalation date, defaulting to its end date when null."""
    return requests.fill_escalation_dates(_read_requests(spark, data_dir)).select(
        "id_pedimento", "fec_fin", "fec_escala", "defaulted"
    )


def request_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that cannot appear on the board because of a missing ancestor or a cycle."""
    return requests.find_broken_links(_read_requests(spark, data_dir))


def request_subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate progress, dates, blocking incidents and comments over each request's subtree."""
    data = Dataset(spark, data_dir)
    return requests.compute_subtree_totals(
        data.read("work_requests"),
        data.read("incidents"),
        data.read("request_comments"),
    )


def user_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open work for each manager, including all direct and indirect reports."""
    data = Dataset(spark, data_dir)
    return users.compute_team_totals(
        data.read("staff_users"), data.read("work_requests"), data.read("incidents")
    )


def request_escalations(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Return each request due for escalation, with its owner's nearest active manager."""
    data = Dataset(spark, data_dir)
    return users.find_escalations(
        data.read("work_requests"), data.read("staff_users"), run.time.date()
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("work_requests")
