"""Apply the catalog of validation rules to ingested rows.

A rule references a check and limits it to a scope. Many rules share a few checks, so each check is
evaluated once per row, and only rows that fail one are matched against the rules.
"""

from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.logic import any_of
from tallybook.functions.numbers import null_to_zero
from tallybook.functions.scopes import matches_scope
from tallybook.functions.text import null_to_empty, empty_to_null
from tallybook.functions.times import timestamp_ntz_literal
from tallybook.operators.joins import union_all
from tallybook.scratch import materialize
from tallybook.vocabulary import HIGH


@dataclass(frozen=True)
class Check:
    """A SQL predicate for valid rows and the column to report on failure. A null result fails."""

    passes: str
    shows: str


CHECKS: Mapping[str, Check] = {
    "fn_rfc_longitud": Check("length(rfc) IN (12, 13)", shows="rfc"),
    "fn_prima_positiva": Check("prima > 0", shows="prima"),
    "fn_moneda_catalogo": Check("moneda IN ('MXN', 'USD', 'UDI')", shows="moneda"),
    "fn_vigencia_orden": Check("fec_fin >= fec_inicio", shows="fec_fin"),
}

# Maps the scope columns of an ingested row to their names in the rule catalog.
SCOPE_COLUMN_MAP = {
    "linea_negocio": "linea_producto",
    "ramo": "ramo",
    "subramo": "subramo",
    "cve_producto": "cve_producto",
}
ROW_KEY_COLUMNS = ("period", "tabla", "load_no", "record_id", "poliza_id_nk")
# The columns that fully determine which rules a row violates: its scope and its failed checks.
CASE = (*SCOPE_COLUMN_MAP, "failures")
APPLICABLE_RULES_COL = "_covering_rules"


class RuleSet:
    """The rules in effect at `as_of`: active, within their validity period, and using one of `checks`.

    Rows are matched to rules in a single scan, using equi-joins on the branch. Spark broadcasts a
    catalog of typical size, in which case the rows are not shuffled.
    """

    def __init__(
        self, catalog: DataFrame, as_of: datetime, checks: Mapping[str, Check] = CHECKS
    ):
        as_of_ts = timestamp_ntz_literal(as_of)
        is_effective = as_of_ts.between(
            F.coalesce("vigencia.inicio", as_of_ts),
            F.coalesce("vigencia.fin", as_of_ts),
        )
        check_no = F.array_position(
            F.lit(list(checks)), null_to_empty("nombre_funcion")
        ).cast("int")
        active_rules = catalog.where("activo").withColumn("check_no", check_no)
        self._names = list(checks)
        self._checks = list(checks.values())
        self._unknown = active_rules.where(F.col("check_no") == 0)
        self.running = active_rules.where(
            (F.col("check_no") > 0) & is_effective
        ).select(
            "id_incidencia",
            "severidad",
            "check_no",
            *[
                null_to_empty(catalog_col).alias(name)
                for name, catalog_col in SCOPE_COLUMN_MAP.items()
            ],
        )

    def unknown_checks(self) -> DataFrame:
        """Return the active rules that cannot run because their check is not implemented."""
        return self._unknown.select("id_incidencia", "nombre_funcion", "severidad")

    def failed_checks(self) -> Column:
        """Return a boolean array with one element per check, true where the row fails it."""
        return F.array(*self._failures())

    def fails_a_check(self) -> Column:
        """Return true if the row fails any check, whether or not a rule applies that check to it."""
        return any_of(self._failures())

    def with_covering_rules(self, df: DataFrame, condition: Column) -> DataFrame:
        """Add an array of the rules whose scope matches the row, empty unless `condition` is true."""
        rules_by_branch = self.running.groupBy("ramo").agg(
            F.collect_list(F.struct("*"))
        )
        # A literal '' join key for the wildcard-branch rules would cause a nested loop join.
        join_keys = {
            "_own": empty_to_null("ramo"),
            "_general": F.left(null_to_empty("ramo"), F.lit(0)),
        }
        joined, rule_arrays = df, []
        for name, join_key in join_keys.items():
            join_condition = F.when(condition, join_key) == F.col(f"{name}_branch")
            joined = joined.join(
                rules_by_branch.toDF(f"{name}_branch", name), join_condition, "left"
            )
            rule_arrays.append(
                F.filter(
                    F.coalesce(name, F.array()),
                    lambda rule: matches_scope(rule, SCOPE_COLUMN_MAP),
                )
            )
        applicable_rules = F.when(condition, F.concat(*rule_arrays)).otherwise(
            F.array()
        )
        return joined.select(*df.columns, applicable_rules.alias(APPLICABLE_RULES_COL))

    def findings(
        self, df: DataFrame, keep: Sequence[str] = ROW_KEY_COLUMNS
    ) -> DataFrame:
        """Return one row per input row and violated rule, with its scope and the invalid value."""
        return self.judge(self.suspects(df, keep))

    def suspects(
        self, df: DataFrame, keep: Sequence[str] = ROW_KEY_COLUMNS
    ) -> DataFrame:
        """Return rows that fail a check, with only the columns `judge` needs. Supports streaming."""
        checked_values = F.array(
            *[F.col(check.shows).cast("string") for check in self._checks]
        )
        return df.where(self.fails_a_check()).select(
            *SCOPE_COLUMN_MAP,
            F.struct(*keep).alias("kept"),
            self.failed_checks().alias("failures"),
            checked_values.alias("values"),
        )

    def judge(self, failed_rows: DataFrame) -> DataFrame:
        """Match the output of `suspects` against the rules and return one row per violation."""
        checked_cols = F.lit([check.shows for check in self._checks])
        check_no = F.col("rule.check_no")
        return (
            self.with_covering_rules(failed_rows, F.lit(True))
            .withColumn("rule", F.explode(get_failed_rules(F.col("failures"))))
            .select(
                "kept.*",
                *SCOPE_COLUMN_MAP,
                "rule.id_incidencia",
                "rule.severidad",
                F.element_at(F.lit(self._names), check_no).alias("nombre_funcion"),
                F.element_at(checked_cols, check_no).alias("checked_column"),
                F.element_at("values", check_no).alias("valor_incorrecto"),
            )
        )

    def scorecard(self, df: DataFrame) -> DataFrame:
        """Count checked rows, failed rows and failed policies per period and rule in effect."""
        group_counts = materialize(self._kinds(df))
        rule_matches = self.with_covering_rules(group_counts, F.lit(True)).select(
            "period", "failures", "policy", "count", F.inline(APPLICABLE_RULES_COL)
        )
        # Report every rule for every period, even if it applied to no rows in that period.
        periods = group_counts.agg(F.collect_set("period")).scalar()
        rule_periods = self.running.select(
            "id_incidencia", periods.alias("months")
        ).select("id_incidencia", F.explode("months").alias("period"))
        check_failed = F.element_at("failures", F.col("check_no"))
        return (
            union_all([rule_matches, rule_periods])
            .groupBy("period", "id_incidencia")
            .agg(
                null_to_zero(F.sum("count")).alias("checked_rows"),
                null_to_zero(F.sum(F.when(check_failed, F.col("count")))).alias(
                    "failed_rows"
                ),
                F.count_distinct(F.when(check_failed, F.col("policy"))).alias(
                    "failed_policies"
                ),
            )
            .withColumn("failure_rate", F.try_divide("failed_rows", "checked_rows"))
        )

    def impact_of(self, pending: "RuleSet", df: DataFrame) -> DataFrame:
        """Count the rows that `pending` rules would newly hold or release, per period and branch.

        Both rule sets must have the same checks. A row is held if it violates a high-severity rule.
        """
        # Rules treat null and empty scopes alike, and null join keys would never match.
        group_counts = materialize(self._kinds(df)).fillna("", list(SCOPE_COLUMN_MAP))
        hold_flags = materialize(self._verdicts(pending, group_counts))
        flagged_groups = group_counts.join(hold_flags, list(CASE), "left").fillna(
            False, ["before", "after"]
        )

        def count_rows_where(condition: Column) -> Column:
            return null_to_zero(F.sum(F.when(condition, F.col("count"))))

        held_before = F.col("before")
        held_after = F.col("after")
        return flagged_groups.groupBy("period", "ramo").agg(
            F.sum("count").alias("total_rows"),
            count_rows_where(held_before).alias("held_before"),
            count_rows_where(held_after).alias("held_after"),
            count_rows_where(held_after & ~held_before).alias("newly_held"),
            count_rows_where(held_before & ~held_after).alias("released"),
            F.count_distinct(
                F.when(held_before != held_after, empty_to_null("policy"))
            ).alias("affected_policies"),
        )

    def _verdicts(self, pending: "RuleSet", group_counts: DataFrame) -> DataFrame:
        """Return each distinct failing `CASE` with flags for whether it is held `before` and `after`.

        Evaluating distinct cases rather than rows avoids join fan-out across policies and periods.
        """
        failures = F.col("failures")
        cases = (
            group_counts.where(F.array_contains(failures, True))
            .select(*CASE)
            .distinct()
        )
        for name, rule_set in {"before": self, "after": pending}.items():
            cases_with_rules = rule_set._holding().with_covering_rules(
                cases, F.lit(True)
            )
            cases = cases_with_rules.withColumn(
                name, F.size(get_failed_rules(failures)) > 0
            ).drop(APPLICABLE_RULES_COL)
        return cases

    def _holding(self) -> "RuleSet":
        """Return the high-severity rules without their ids, deduplicated by check and scope."""
        high_severity_rules = self.running.where(F.col("severidad") == HIGH)
        rule_set = copy(self)
        rule_set.running = high_severity_rules.select(
            "check_no", *SCOPE_COLUMN_MAP
        ).distinct()
        return rule_set

    def _failures(self) -> list[Column]:
        return [F.expr(f"({check.passes}) IS NOT TRUE") for check in self._checks]

    def _kinds(self, df: DataFrame) -> DataFrame:
        """Count rows by period, scope and check results. Failing rows are also grouped by policy."""
        return df.groupBy(
            "period",
            *SCOPE_COLUMN_MAP,
            self.failed_checks().alias("failures"),
            F.when(self.fails_a_check(), F.col("poliza_id_nk")).alias("policy"),
        ).count()


def get_failed_rules(failed_checks: Column) -> Column:
    """Filter the rules added by `RuleSet.with_covering_rules` to those whose check failed."""
    return F.filter(
        APPLICABLE_RULES_COL, lambda rule: F.element_at(failed_checks, rule["check_no"])
    )
