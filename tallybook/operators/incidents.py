"""Incident prioritization, ageing, owner routing and duplicate detection."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import all_of
from tallybook.functions.numbers import null_to_zero
from tallybook.functions.scopes import matching_scope_patterns
from tallybook.functions.states import incident_is_open, incident_priority
from tallybook.functions.text import is_filled, null_to_empty
from tallybook.functions.times import timestamp_ntz_literal, whole_days_between
from tallybook.operators.joins import salted_lookup_join, union_all
from tallybook.operators.ordering import with_position

BRANCH_COLUMNS = ("linea_negocio", "ramo")
DETAIL_COLUMNS = ("subramo", "cve_producto")


def age_in_days(as_of: datetime) -> Column:
    """Return whole days since detection: 0 for a null date, negative for a future date."""
    return null_to_zero(
        whole_days_between(F.col("fec_deteccion"), timestamp_ntz_literal(as_of))
    )


def build_work_queue(incidents: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add `priority` and a row number `pos` ordered by it, partitioned by the `per` columns."""
    prioritized = incidents.withColumn("priority", incident_priority())
    return with_position(prioritized, per, ["priority", "id_bitacora"])


def find_duplicate_incidents(
    incidents: DataFrame, precedence: Column | None = None
) -> DataFrame:
    """Return duplicate incidents, each with its group's first incident id and size.

    Duplicates share a policy, incorrect value and description (trimmed, case-insensitive). The
    first incident is the one with the lowest `precedence`, if given, and then the oldest.
    """
    description = F.lower(F.trim("descripcion_error")).alias("description")
    dedup_key = F.struct("poliza_id_nk", "valores.valor_incorrecto", description)
    age_order = (F.isnull("fec_deteccion"), "fec_deteccion", "id_bitacora")
    sort_key = (
        F.struct(*age_order) if precedence is None else F.struct(precedence, *age_order)
    )
    keyed = incidents.where(is_filled("poliza_id_nk")).select(
        "id_bitacora", sort_key.alias("seniority"), dedup_key.alias("finding")
    )
    duplicate_groups = (
        keyed.groupBy("finding")
        .agg(
            F.min("seniority")["id_bitacora"].alias("first_id"),
            F.count("*").alias("group_size"),
        )
        .where(F.col("group_size") > 1)
    )
    return (
        salted_lookup_join(keyed, duplicate_groups, ["finding"], "inner")
        .where(F.col("id_bitacora") != F.col("first_id"))
        .select("id_bitacora", "first_id", "group_size")
    )


def find_redundant_incidents(incidents: DataFrame) -> DataFrame:
    """Return open incidents that duplicate a more severe or older open incident."""
    return find_duplicate_incidents(
        incidents.where(incident_is_open()), incident_priority()
    )


def propose_owners(incidents: DataFrame, users: DataFrame) -> DataFrame:
    """Run `match_owners_by_scope` on open, unassigned incidents."""
    unassigned = incidents.where(incident_is_open() & ~is_filled("usuario_atencion"))
    return match_owners_by_scope(unassigned, users)


def match_owners_by_scope(incidents: DataFrame, users: DataFrame) -> DataFrame:
    """Return the number of eligible active users and the best match for each incident.

    Responsibilities are ranked by specificity, then the principal flag, then lowest user id.
    Users are pre-aggregated by scope to avoid a many-to-many join between incidents and users.
    """
    scope_columns = [*BRANCH_COLUMNS, *DETAIL_COLUMNS]
    incident_scopes = incidents.select(
        "id_bitacora",
        *BRANCH_COLUMNS,
        null_to_empty("sub_ramo").alias("subramo"),
        null_to_empty("cve_producto").alias("cve_producto"),
    )
    scope_patterns = (
        incident_scopes.select(*scope_columns)
        .distinct()
        .withColumn("pattern", F.explode(matching_scope_patterns(DETAIL_COLUMNS)))
    )
    candidates_by_scope = (
        salted_lookup_join(
            scope_patterns,
            _aggregate_candidates_by_pattern(users),
            [*BRANCH_COLUMNS, "pattern"],
            "inner",
        )
        .groupBy(*scope_columns)
        .agg(
            F.sum("users").alias("candidates"),
            F.min("best")["id_usuario"].alias("proposed_owner"),
        )
    )
    return salted_lookup_join(
        incident_scopes, candidates_by_scope, scope_columns
    ).select(
        "id_bitacora", null_to_zero("candidates").alias("candidates"), "proposed_owner"
    )


def _aggregate_candidates_by_pattern(users: DataFrame) -> DataFrame:
    """Return the `best` match and `users` count per branch and (sub-branch, product) pattern.

    Summing `users` over the patterns that match a scope counts each eligible user exactly once. A
    responsibility is counted only if its user has no broader one. Where a user covers both a whole
    sub-branch and a whole product, their overlap is subtracted (inclusion-exclusion).
    """
    is_any_sub_branch, is_any_product = (F.col(name) == "" for name in DETAIL_COLUMNS)
    pattern = F.struct(*DETAIL_COLUMNS)
    # These sets are bounded by one user's responsibilities, which already fit in a single row.
    user_patterns = (
        users.where("activo")
        .select("id_usuario", F.inline("responsabilidades"))
        .where(all_of(map(is_filled, BRANCH_COLUMNS)))
        .fillna("", list(DETAIL_COLUMNS))
        .groupBy("id_usuario", *BRANCH_COLUMNS)
        .agg(
            F.collect_set(pattern).alias("held"),
            F.collect_set(F.when(F.col("es_principal"), pattern)).alias("principal"),
            F.collect_set(F.when(is_any_product, F.col("subramo"))).alias("whole_subs"),
            F.collect_set(F.when(is_any_sub_branch, F.col("cve_producto"))).alias(
                "whole_products"
            ),
        )
    )
    is_broadest = (
        F.size(F.array_intersect("held", matching_scope_patterns(DETAIL_COLUMNS))) == 1
    )
    wildcard_count = is_any_sub_branch.cast("int") + is_any_product.cast("int")
    candidates = user_patterns.select("*", F.inline("held")).select(
        *BRANCH_COLUMNS,
        *DETAIL_COLUMNS,
        is_broadest.cast("int").alias("users"),
        F.struct(
            wildcard_count, ~F.array_contains("principal", pattern), "id_usuario"
        ).alias("best"),
    )
    overlap_corrections = (
        user_patterns.where(~F.array_contains("whole_subs", ""))
        .withColumn("subramo", F.explode("whole_subs"))
        .withColumn("cve_producto", F.explode("whole_products"))
        .select(*BRANCH_COLUMNS, *DETAIL_COLUMNS, F.lit(-1).alias("users"))
    )
    return (
        union_all([candidates, overlap_corrections])
        .groupBy(*BRANCH_COLUMNS, pattern.alias("pattern"))
        .agg(F.sum("users").alias("users"), F.min("best").alias("best"))
    )
