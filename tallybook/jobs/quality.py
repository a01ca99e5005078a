"""Jobs that validate and correct ingested rows and keep the incident register in sync."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import is_filled
from tallybook.functions.times import validate_period
from tallybook.operators import quality
from tallybook.operators.changes import (
    BulkEdit,
    changes_from_calls,
    insert_if_absent,
    update_by_key,
)
from tallybook.operators.incidents import match_owners_by_scope
from tallybook.operators.quality import POLICY_ID_COL, TAX_ID_COL
from tallybook.operators.rules import CHECKS, Check, RuleSet
from tallybook.registers import INCIDENTS, RULES
from tallybook.run import Run
from tallybook.scratch import materialize
from tallybook.sources.store import Store
from tallybook.sources.tables import Table

FINDINGS_TABLE = "findings"
CORRECTED_ROWS_TABLE = "corrected_rows"
TRIAGED_ROWS_TABLE = "triaged_rows"
RULES_WITHOUT_CHECK = "rules_without_check"
FINDINGS_WITHOUT_POLICY = "findings_without_policy"

OWNER_COLUMN = "usuario_atencion"
FINDING_GROUP_COLUMNS = (
    *("id_incidencia", POLICY_ID_COL, "valor_incorrecto", "severidad"),
    *(
        "findings",
        "first_period",
        "last_period",
        "known_incident",
        "is_new",
        "new_incident",
    ),
)


def validate_rows(
    store: Store,
    df: DataFrame,
    rule_catalog: DataFrame,
    run: Run | None = None,
    checks: Mapping[str, Check] = CHECKS,
    period: str | None = None,
) -> DataFrame:
    """Validate rows, overwrite the findings table or one `period` of it, and return the findings.

    Active rules with no matching entry in `checks` cannot run and are quarantined.
    """
    run = run or Run.start()
    rules = RuleSet(rule_catalog, run.time, checks)
    store.quarantine(RULES_WITHOUT_CHECK, rules.unknown_checks(), run.id)
    findings = rules.findings(_filter_by_period(df, period))
    return _overwrite_table(
        store.table(FINDINGS_TABLE, partition_by=["period"]), findings, period
    )


def correct_rows(
    store: Store,
    df: DataFrame,
    incidents: DataFrame,
    key: str = POLICY_ID_COL,
    column: str = TAX_ID_COL,
    period: str | None = None,
) -> DataFrame:
    """Apply the incidents' suggested values to `column` and write all rows, or one `period`.

    Returns the stored rows that changed, with `old_value` and the incident in `corrected_by`.
    """
    corrected_df = quality.apply_corrections(
        _filter_by_period(df, period), incidents, key, column
    )
    table = store.table(CORRECTED_ROWS_TABLE, partition_by=["period"])
    return _overwrite_table(table, corrected_df, period).where(
        F.isnotnull("corrected_by")
    )


def corrected_rows(store: Store) -> DataFrame:
    """Read all rows written by `correct_rows`, changed or not, with their original columns."""
    return store.table(CORRECTED_ROWS_TABLE).read().drop("old_value", "corrected_by")


def run_quality_cycle(
    store: Store,
    df: DataFrame,
    rule_catalog: DataFrame,
    incidents: DataFrame,
    run: Run | None = None,
    checks: Mapping[str, Check] = CHECKS,
    period: str | None = None,
) -> DataFrame:
    """Validate, correct and revalidate rows, then overwrite `published_rows` and `held_rows`.

    Both outputs are partitions of one table, so the rows are written once and committed atomically.
    If `period` is given, other months are left unchanged. Returns the row counts per output.
    """
    rules = RuleSet(rule_catalog, (run or Run.start()).time, checks)
    triaged_df = quality.correct_and_triage(
        _filter_by_period(df, period), rules, incidents
    )
    return quality.summarize_triage(
        _overwrite_table(_get_triaged_table(store), triaged_df, period)
    )


def published_rows(store: Store) -> DataFrame:
    """Read the corrected rows that passed the quality cycle, with their original columns."""
    return _read_by_disposition(store, quality.PUBLISHED).drop(
        "corrected_by", "failed_rules"
    )


def held_rows(store: Store) -> DataFrame:
    """Read the rows quarantined by the quality cycle, with their `failed_rules`."""
    return _read_by_disposition(store, quality.HELD)


def open_incidents(
    store: Store,
    findings: DataFrame,
    run: Run | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Insert an incident, with its scope, for each group of findings that has no open incident.

    If `users` is given, each new incident is assigned the best-matching owner, and its group gets
    a `candidates` count. Findings without a policy are quarantined. Returns all groups with their
    existing or new incident. Idempotent: on a rerun, the findings match the inserted incidents.
    """
    run = run or Run.start()
    store.quarantine(
        FINDINGS_WITHOUT_POLICY, findings.where(~is_filled(POLICY_ID_COL)), run.id
    )
    table = store.register(INCIDENTS)
    current_df = table.read()
    matched_df = materialize(quality.match_findings(findings, current_df, run.time))
    new_df = quality.build_new_incidents(matched_df)
    groups = matched_df.select(*FINDING_GROUP_COLUMNS)
    if users is not None:
        owners = materialize(match_owners_by_scope(new_df, users))
        new_df = new_df.join(
            owners.withColumnRenamed("proposed_owner", OWNER_COLUMN), INCIDENTS.key
        )
        counts = owners.select(F.col(INCIDENTS.key).alias("new_incident"), "candidates")
        groups = groups.join(counts, "new_incident", "left").select(
            *FINDING_GROUP_COLUMNS, "candidates"
        )
    # Make severity optional: a rule may omit it, and its findings must still be tracked.
    model = replace(
        INCIDENTS, required=tuple(c for c in INCIDENTS.required if c != "severidad")
    )
    table.upsert(insert_if_absent(current_df, new_df, model, run.time).changed)
    return groups


def triage_findings(
    store: Store,
    df: DataFrame,
    rule_catalog: DataFrame,
    users: DataFrame,
    run: Run | None = None,
    checks: Mapping[str, Check] = CHECKS,
    period: str | None = None,
) -> DataFrame:
    """Validate rows, open an incident for each untracked failure, and assign owners by scope.

    Returns the new incidents as stored, each with the originating rule, value and severity.
    """
    run = run or Run.start()
    findings = validate_rows(store, df, rule_catalog, run, checks, period)
    groups = open_incidents(store, findings, run, users).drop(POLICY_ID_COL)
    incidents = store.register(INCIDENTS).read().drop("severidad")
    return incidents.join(groups, F.col(INCIDENTS.key) == F.col("new_incident")).select(
        *(
            "id_incidencia",
            POLICY_ID_COL,
            "valor_incorrecto",
            INCIDENTS.key,
            "severidad",
            "findings",
        ),
        *quality.INCIDENT_SCOPE_COLUMNS,
        *(
            "candidates",
            OWNER_COLUMN,
            "status",
            "fase_proceso",
            "fec_deteccion",
            "descripcion_error",
        ),
    )


def preview_rule_changes(
    df: DataFrame,
    rule_catalog: DataFrame,
    calls: DataFrame,
    run: Run | None = None,
    checks: Mapping[str, Check] = CHECKS,
    period: str | None = None,
) -> DataFrame:
    """Dry-run the rule changes in `calls` and report what they would quarantine or release."""
    as_of = (run or Run.start()).time
    changes = materialize(changes_from_calls(calls, RULES))
    pending_rules = RuleSet(
        materialize(BulkEdit(RULES, rule_catalog, changes).state), as_of, checks
    )
    return RuleSet(rule_catalog, as_of, checks).impact_of(
        pending_rules, _filter_by_period(df, period)
    )


def close_reprocessed_incidents(
    store: Store, df: DataFrame, run: Run | None = None, column: str = TAX_ID_COL
) -> DataFrame:
    """Close open incidents on `column` whose invalid value is gone. Return all checked incidents."""
    run = run or Run.start()
    table = store.register(INCIDENTS)
    current_df = table.read()
    checked_df = materialize(
        quality.recheck_incidents(current_df, df, run.time, column)
    )
    closed_df = checked_df.where("closed").select(INCIDENTS.key, "status")
    table.upsert(
        update_by_key(current_df, closed_df, INCIDENTS, run.time, ["status"]).changed
    )
    return checked_df


def _filter_by_period(df: DataFrame, period: str | None) -> DataFrame:
    return (
        df if period is None else df.where(F.col("period") == validate_period(period))
    )


def _overwrite_table(table: Table, df: DataFrame, period: str | None) -> DataFrame:
    if period is None:
        table.overwrite(df)
        return table.read()
    table.overwrite_partitions(df, [period])
    return table.read([period])


def _get_triaged_table(store: Store) -> Table:
    return store.table(TRIAGED_ROWS_TABLE, partition_by=["period", "disposition"])


def _read_by_disposition(store: Store, disposition: str) -> DataFrame:
    df = _get_triaged_table(store).read().where(F.col("disposition") == disposition)
    return df.drop("failed_before", "disposition")
