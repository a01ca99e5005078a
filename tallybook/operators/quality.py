"""Data quality workflow: correct and quarantine landed rows, and open and close incidents."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallybook import vocabulary as codes
from tallybook.functions.numbers import null_to_zero
from tallybook.functions.states import incident_is_blocking, incident_is_open
from tallybook.functions.text import (
    contains,
    fingerprint,
    is_filled,
    null_to_empty,
    empty_to_null,
)
from tallybook.functions.times import timestamp_ntz_literal
from tallybook.operators.joins import salted_lookup_join
from tallybook.operators.projection import select_max_per_key
from tallybook.operators.reconcile import TABLE_KEY
from tallybook.operators.rules import SCOPE_COLUMN_MAP, RuleSet, get_failed_rules
from tallybook.scratch import materialize

POLICY_ID_COL = "poliza_id_nk"
TAX_ID_COL = "rfc"
WRONG_VALUE_COL = "valores.valor_incorrecto"
PUBLISHED, HELD = "published", "held"
# Incident column names for the columns of `rules.SCOPE_COLUMN_MAP`, in the same order.
INCIDENT_SCOPE_COLUMNS = ("linea_negocio", "ramo", "sub_ramo", "cve_producto")

# Includes the column name so `apply_corrections` and `recheck_incidents` can match the incident.
FINDING_DESCRIPTION_TEMPLATE = (
    "El campo %s incumple la regla %s (%s) en %d fila(s), de %s a %s"
)


def apply_corrections(
    landed_df: DataFrame,
    incidents_df: DataFrame,
    key_col: str = POLICY_ID_COL,
    column: str = TAX_ID_COL,
) -> DataFrame:
    """Replace wrong values of `column` with the suggestions of incidents matched on `key_col`.

    An active incident applies if its description mentions the column and the row still has its
    wrong value; the most recently updated one takes precedence. Corrections do not chain. Changed
    rows get their original value in `old_value` and the incident id in `corrected_by`.
    """
    suggestions_df = materialize(
        _get_latest_suggestions(incidents_df, landed_df.schema[column])
    )
    original = F.col(column)
    corrected = F.coalesce("_suggestion", column)
    is_changed = ~corrected.eqNullSafe(original)
    old_value = F.when(is_changed, original)
    corrected_by = F.when(is_changed, F.col("corrected_by"))
    return (
        salted_lookup_join(
            landed_df.select("*", _case(key_col, column)), suggestions_df, ["_case"]
        )
        .withColumns(
            {column: corrected, "old_value": old_value, "corrected_by": corrected_by}
        )
        .select(*landed_df.columns, "old_value", "corrected_by")
    )


def correct_and_triage(
    landed_df: DataFrame, rules: RuleSet, incidents_df: DataFrame
) -> DataFrame:
    """Validate each row, correct its tax id, and revalidate it.

    Adds `failed_before`, `corrected_by`, the remaining `failed_rules`, and the `disposition`:
    'held' if a high-severity rule still fails, otherwise 'published'.
    """
    failures_before = F.col("_before")
    failures_after = F.col("_after")
    validated_df = landed_df.withColumn("_before", rules.failed_checks())
    corrected_df = apply_corrections(validated_df, incidents_df).withColumn(
        "_after", rules.failed_checks()
    )
    has_failed_check = F.array_contains(failures_before, True) | F.array_contains(
        failures_after, True
    )
    remaining_failures = F.col("_remaining")
    is_held = F.array_contains(remaining_failures["severidad"], codes.HIGH)
    return (
        rules.with_covering_rules(corrected_df, has_failed_check)
        .withColumn("_remaining", get_failed_rules(failures_after))
        .select(
            *landed_df.columns,
            (F.size(get_failed_rules(failures_before)) > 0).alias("failed_before"),
            "corrected_by",
            F.sort_array(remaining_failures["id_incidencia"]).alias("failed_rules"),
            F.when(is_held, HELD).otherwise(PUBLISHED).alias("disposition"),
        )
    )


def summarize_triage(triaged_df: DataFrame) -> DataFrame:
    """Count the failing, corrected, held and published rows of `correct_and_triage` per table."""
    return triaged_df.groupBy(*TABLE_KEY).agg(
        F.count("*").alias("total_rows"),
        F.count_if("failed_before").alias("failing_before"),
        F.count("corrected_by").alias("corrected_rows"),
        F.count_if(F.size("failed_rules") > 0).alias("failing_after"),
        F.count_if(F.col("disposition") == HELD).alias("held_rows"),
        F.count_if(F.col("disposition") == PUBLISHED).alias("published_rows"),
    )


def match_findings(
    findings_df: DataFrame, incidents_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Group findings by rule, policy and value, and match each group to an open incident.

    Unmatched groups get a generated id in `new_incident`. The id also depends on the run time, so a
    finding that recurs after its incident was closed opens a new one. Null values are treated as '',
    and `filled_values` counts the non-null ones. Each group takes its most frequent scope, with ties
    broken by specificity and then by sort order.
    """
    join_keys = [POLICY_ID_COL, "valor_incorrecto"]
    rule_cols = ["id_incidencia", "severidad", "nombre_funcion", "checked_column"]
    scope_cols = [
        null_to_empty(source).alias(name)
        for source, name in zip(SCOPE_COLUMN_MAP, INCIDENT_SCOPE_COLUMNS)
    ]
    blank_count = sum(
        (F.col(name) == "").cast("int") for name in INCIDENT_SCOPE_COLUMNS
    )
    most_frequent_scope = F.min(
        F.struct(-F.col("findings"), blank_count, *INCIDENT_SCOPE_COLUMNS)
    )
    grouped_df = (
        findings_df.where(is_filled(POLICY_ID_COL))
        .groupBy(
            *rule_cols,
            POLICY_ID_COL,
            null_to_empty("valor_incorrecto").alias("valor_incorrecto"),
            *scope_cols,
        )
        .agg(
            F.count("*").alias("findings"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("valor_incorrecto").alias("filled_values"),
        )
        .groupBy(*rule_cols, *join_keys)
        .agg(
            F.sum("findings").alias("findings"),
            F.min("first_period").alias("first_period"),
            F.max("last_period").alias("last_period"),
            F.sum("filled_values").alias("filled_values"),
            *[most_frequent_scope[name].alias(name) for name in INCIDENT_SCOPE_COLUMNS],
        )
    )
    open_incidents_df = (
        incidents_df.where(incident_is_open())
        .groupBy(
            POLICY_ID_COL, null_to_empty(WRONG_VALUE_COL).alias("valor_incorrecto")
        )
        .agg(F.min("id_bitacora").alias("known_incident"))
    )
    is_new = F.isnull("known_incident")
    new_incident_id = F.concat(
        F.lit(f"INC-{as_of:%y%m%d}-"),
        fingerprint("id_incidencia", *join_keys, timestamp_ntz_literal(as_of)),
    )
    return grouped_df.join(open_incidents_df, join_keys, "left").select(
        *grouped_df.columns,
        "known_incident",
        is_new.alias("is_new"),
        F.when(is_new, new_incident_id).alias("new_incident"),
    )


def build_new_incidents(matched_df: DataFrame) -> DataFrame:
    """Build the incident records to insert for the new groups from `match_findings`."""
    rule_cols = ("checked_column", "id_incidencia", "nombre_funcion")
    template_cols = (*rule_cols, "findings", "first_period", "last_period")
    description = F.format_string(FINDING_DESCRIPTION_TEMPLATE, *template_cols)
    wrong_value = F.when(F.col("filled_values") > 0, F.col("valor_incorrecto"))
    new_findings_df = matched_df.where("is_new").replace(
        codes.RULE_WARNING, codes.WARNING, "severidad"
    )
    return new_findings_df.select(
        F.col("new_incident").alias("id_bitacora"),
        POLICY_ID_COL,
        "severidad",
        *INCIDENT_SCOPE_COLUMNS,
        description.alias("descripcion_error"),
        F.struct(wrong_value, F.lit(None)).alias("valores"),
    )


def recheck_incidents(
    incidents_df: DataFrame,
    landed_df: DataFrame,
    as_of: datetime,
    column: str = TAX_ID_COL,
) -> DataFrame:
    """Check each open incident's wrong value of `column` against its policy's latest landed month.

    If the policy has landed without that value, the incident is marked `closed` and gets its new
    status. Null is treated as '', so a value that is still missing keeps its incident open.
    """
    open_incidents_df = incidents_df.where(
        incident_is_open() & contains("descripcion_error", column)
    )
    join_key = _case(POLICY_ID_COL, null_to_empty(WRONG_VALUE_COL))
    candidates_df = materialize(
        open_incidents_df.select(
            "id_bitacora", POLICY_ID_COL, join_key, "status", "fec_actualizacion"
        )
    )
    # Pre-aggregate to one row per policy, value and month, however many transactions a policy has.
    value = null_to_empty(F.col(column).cast("string")).alias("value")
    value_counts_df = landed_df.groupBy(POLICY_ID_COL, value, "period").count()
    candidate_counts_df = materialize(
        value_counts_df.join(
            candidates_df.select(POLICY_ID_COL).distinct(), POLICY_ID_COL
        )
    )
    latest_period_df = candidate_counts_df.groupBy(POLICY_ID_COL).agg(
        F.max("period").alias("checked_period")
    )
    keyed_counts_df = candidate_counts_df.select(
        _case(POLICY_ID_COL, "value"), F.col("period").alias("checked_period"), "count"
    )
    with_period_df = salted_lookup_join(
        candidates_df, latest_period_df, [POLICY_ID_COL]
    )

    is_closed = F.isnotnull("checked_period") & F.isnull("count")
    close_updates = {
        "status": F.lit(codes.CLOSED_BY_REPROCESS),
        "fec_actualizacion": timestamp_ntz_literal(as_of),
    }
    return salted_lookup_join(
        with_period_df, keyed_counts_df, ["_case", "checked_period"]
    ).select(
        "id_bitacora",
        "checked_period",
        null_to_zero("count").alias("rows_still_wrong"),
        is_closed.alias("closed"),
        *[
            F.coalesce(F.when(is_closed, value), name).alias(name)
            for name, value in close_updates.items()
        ],
    )


def evaluate_reporting_gate(landed_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Count rows blocked by open high-severity incidents and set `can_report`, per period and branch."""
    blocking_counts_df = (
        incidents_df.where(incident_is_blocking() & is_filled(POLICY_ID_COL))
        .groupBy(POLICY_ID_COL)
        .agg(F.count("*").alias("incidents"))
    )
    # Pre-aggregate to one row per policy, month and branch, however many transactions a policy has.
    return (
        landed_df.groupBy("period", null_to_empty("ramo").alias("ramo"), POLICY_ID_COL)
        .count()
        .join(blocking_counts_df, POLICY_ID_COL, "left")
        .groupBy("period", "ramo")
        .agg(
            F.sum("count").alias("total_rows"),
            null_to_zero(F.sum(F.when(F.isnotnull("incidents"), F.col("count")))).alias(
                "blocked_rows"
            ),
            F.count("incidents").alias("blocked_policies"),
            null_to_zero(F.sum("incidents")).alias("blocking_incidents"),
        )
        .withColumn("can_report", F.col("blocked_rows") == 0)
    )


def _get_latest_suggestions(incidents_df: DataFrame, field: StructField) -> DataFrame:
    """Return the latest suggestion castable to the field's type, per policy and wrong value."""
    is_applicable = F.col("activo") & contains("descripcion_error", field.name)
    suggestion = empty_to_null("valores.valor_sugerido").try_cast(field.dataType)
    suggestions_df = incidents_df.where(
        is_applicable & F.isnotnull(POLICY_ID_COL) & suggestion.isNotNull()
    ).select(
        _case(POLICY_ID_COL, WRONG_VALUE_COL),
        suggestion.alias("_suggestion"),
        F.col("id_bitacora").alias("corrected_by"),
        "fec_actualizacion",
    )
    latest_df = select_max_per_key(
        suggestions_df, ["_case"], ["fec_actualizacion", "corrected_by"]
    )
    return latest_df.drop("fec_actualizacion")


def _case(key_col: str, value: Column | str) -> Column:
    """Build a null-safe composite join key from two columns cast to string."""
    return (
        F.struct(key_col, value).cast("struct<key:string,value:string>").alias("_case")
    )
