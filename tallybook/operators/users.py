"""User form validation, and workload rollups and escalations along the reporting hierarchy."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import matching_labels
from tallybook.functions.numbers import null_to_zero
from tallybook.functions.states import incident_is_blocking, request_is_active
from tallybook.functions.text import is_filled, matches, null_to_empty, empty_to_null
from tallybook.operators.forest import CYCLE, ROOT, PathAggregate, Forest
from tallybook.operators.joins import salted_lookup_join, union_all
from tallybook.operators.requests import escalation_date
from tallybook.scratch import materialize

KEY_COL = "id_usuario"
MANAGER_COL = "id_reporta_a"

# Validation patterns of the user entry form. The email pattern comes from the HTML standard.
USER_ID_PATTERN = "[a-zA-Z0-9._@-]+"
DOMAIN_LABEL_PATTERN = "[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
EMAIL_PATTERN = (
    "[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@"
    + rf"{DOMAIN_LABEL_PATTERN}(?:\.{DOMAIN_LABEL_PATTERN})*+"
)

UNASSIGNED_LABEL = "Sin asignar"


def find_form_violations(users: DataFrame) -> DataFrame:
    """Return one row per user and `reason` that the user fails entry form validation."""

    def is_incomplete(responsibility: Column) -> Column:
        return ~(
            is_filled(responsibility["linea_negocio"])
            & is_filled(responsibility["ramo"])
        )

    violation_conditions = {
        "bad_id": ~matches(KEY_COL, USER_ID_PATTERN),
        "no_name": ~is_filled("nombre_completo"),
        "bad_email": ~matches(empty_to_null("correo_electronico"), EMAIL_PATTERN),
        "no_responsibility": _responsibility_count() == 0,
        "incomplete_responsibility": F.exists("responsabilidades", is_incomplete),
    }
    return users.select(
        KEY_COL, F.explode(matching_labels(violation_conditions)).alias("reason")
    )


def summarize_scopes(users: DataFrame) -> DataFrame:
    """Build a short label per user: the first responsibility's branch, plus '+N' for the rest."""
    count = _responsibility_count()
    first_branch = null_to_empty(F.get("responsabilidades", 0)["ramo"])
    suffix = F.when(count > 1, F.format_string("+%d", count - 1))
    label = F.when(count == 0, UNASSIGNED_LABEL).otherwise(
        F.concat_ws(" ", first_branch, suffix)
    )
    return users.select(KEY_COL, count.alias("duty_count"), label.alias("scope_label"))


def compute_team_totals(
    users: DataFrame, requests: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Roll up team size and open work over each user and their direct and indirect reports.

    Users in the same reporting cycle all share the same team.
    """
    measures = ("team_size", "active_requests", "open_high")
    owner_id_dfs = (
        users.select(F.col(KEY_COL).alias("id")),
        requests.where(request_is_active()).select(F.col("id_responsable").alias("id")),
        incidents.where(incident_is_blocking()).select(
            F.col("usuario_atencion").alias("id")
        ),
    )
    sum_exprs = [null_to_zero(F.sum(name)).alias(name) for name in measures]
    facts = union_all(
        df.withColumn(name, F.lit(1)) for name, df in zip(measures, owner_id_dfs)
    )
    user_totals = materialize(facts.groupBy("id").agg(*sum_exprs))

    forest = Forest.resolve(users, KEY_COL, MANAGER_COL)
    nodes_reaching_cycle = forest.nodes.where(F.col("ending") == CYCLE).select(
        "id", "anchor"
    )
    cycle_totals = (
        nodes_reaching_cycle.join(user_totals, "id")
        .groupBy("anchor")
        .agg(F.struct(*sum_exprs).alias("circle"))
    )
    cycle_member_totals = salted_lookup_join(
        nodes_reaching_cycle.join(forest.cycle_members(), "id"),
        cycle_totals,
        ["anchor"],
    )
    return (
        forest.roll_up(user_totals, dict.fromkeys(measures, F.sum))
        .join(forest.nodes, "id", "left_semi")
        .join(cycle_member_totals, "id", "left")
        .select(
            F.col("id").alias(KEY_COL),
            *[F.coalesce(f"circle.{name}", name).alias(name) for name in measures],
        )
    )


def find_nearest_active_managers(users: DataFrame) -> DataFrame:
    """Return the nearest active manager (`escalate_to`, `hops` levels up) of each user who has one."""
    # Drop the manager links of active users so each traversal stops at the first active user.
    is_active = F.col("activo").eqNullSafe(True)
    path_aggregates = {
        "top_is_active": PathAggregate(is_active, lambda ancestor, descendant: ancestor)
    }
    forest = Forest.resolve(
        users, KEY_COL, F.when(~is_active, F.col(MANAGER_COL)), path_aggregates
    )
    escalation_targets = forest.nodes.where(
        (F.col("ending") == ROOT) & F.col("top_is_active")
    ).select(
        F.col("id").alias(MANAGER_COL),
        F.col("anchor").alias("escalate_to"),
        (F.col("depth") + 1).cast("int").alias("hops"),
    )
    users_with_manager = users.where(is_filled(MANAGER_COL)).select(
        KEY_COL, MANAGER_COL
    )
    return (
        salted_lookup_join(
            users_with_manager, escalation_targets, [MANAGER_COL], "inner"
        )
        .where(F.col("escalate_to") != F.col(KEY_COL))
        .drop(MANAGER_COL)
    )


def find_escalations(requests: DataFrame, users: DataFrame, today: date) -> DataFrame:
    """Return active requests that have reached their escalation date, with the manager to escalate to."""
    overdue = requests.where(request_is_active() & (escalation_date() <= today)).select(
        "id_pedimento",
        "id_responsable",
        escalation_date().alias("due_on"),
        F.date_diff(F.lit(today), escalation_date()).alias("days_overdue"),
    )
    managers = find_nearest_active_managers(users).withColumnRenamed(
        KEY_COL, "id_responsable"
    )
    return salted_lookup_join(
        overdue, materialize(managers), ["id_responsable"]
    ).select(*overdue.columns, "escalate_to", "hops")


def _responsibility_count() -> Column:
    return null_to_zero(F.array_size("responsabilidades"))
