"""Metrics for the governance dashboard."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook import vocabulary as codes
from tallybook.functions import states
from tallybook.functions.numbers import null_to_zero
from tallybook.functions.text import null_to_empty, empty_to_null
from tallybook.functions.times import (
    seconds_to_days,
    next_period,
    to_period,
    seconds_between,
)
from tallybook.operators.joins import union_all
from tallybook.operators.projection import append_total_row

# Status labels for an owner's workload.
STATE_BLOCKED = "Bloqueado"
STATE_ALERT = "En Alerta"
STATE_CLEAR = "Al día"

SCOPE_LEVELS = ("linea_negocio", "ramo", "sub_ramo", "cve_producto")
# The dashboard's three filters, each with the column combinations it can filter on.
DASHBOARD_FILTERS = (
    ((), ("linea_negocio",)),
    ((), ("ramo",), ("ramo", "sub_ramo")),
    ((), ("cve_producto",)),
)
ALL_VALUES = "*"
OTHER_SEVERITY = "OTRA"
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def headline(requests: DataFrame, incidents: DataFrame, today: date) -> DataFrame:
    """Compute the dashboard tiles per business line and overall. Rates cover `today`'s month."""
    partials, sum_exprs = _partial_tile_aggregates(
        requests, incidents, today, ["linea_negocio"]
    )
    totals = append_total_row(
        partials.groupBy("linea_negocio").agg(*sum_exprs), "linea_negocio", sum_exprs
    )
    return totals.select("is_total", "linea_negocio", *_tile_columns()).drop(
        "attention_change"
    )


def compute_tiles_by_scope(
    requests: DataFrame, incidents: DataFrame, today: date
) -> DataFrame:
    """Compute the `headline` tiles and the change in resolution time for every filter combination.

    `filters` holds the initials of the filtered columns; unfiltered columns contain '*'.
    """
    partials, sum_exprs = _partial_tile_aggregates(
        requests, incidents, today, SCOPE_LEVELS
    )
    grouping_sets = [
        list(chain(*combo)) for combo in product(*DASHBOARD_FILTERS) if any(combo)
    ]
    subtotals = partials.groupingSets(grouping_sets, *SCOPE_LEVELS).agg(*sum_exprs)
    initials = [F.when(F.isnotnull(name), name[0].upper()) for name in SCOPE_LEVELS]
    # Aggregate the grand total separately so that its row exists even for empty input.
    return (
        union_all([subtotals, partials.agg(*sum_exprs)])
        .select(
            F.concat_ws("", *initials).alias("filters"), *SCOPE_LEVELS, *_tile_columns()
        )
        .fillna(ALL_VALUES, list(SCOPE_LEVELS))
    )


def _partial_tile_aggregates(
    requests: DataFrame, incidents: DataFrame, today: date, group_by: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the tiles' partial counts and sums per group, and the expressions that merge them."""
    keys = [null_to_empty(name).alias(name) for name in group_by]
    is_active = states.request_is_active()
    is_resolved = states.incident_is_resolved()
    detected_this_month = to_period("fec_deteccion") == f"{today:%Y%m}"
    duration, prev_month_duration = (
        F.when(
            is_resolved & (to_period("fec_actualizacion") == f"{day:%Y%m}"),
            _attention_seconds(),
        )
        for day in (today, today - timedelta(days=today.day))
    )
    request_metrics = (
        requests.withColumnRenamed("subramo", "sub_ramo")
        .groupBy(*keys)
        .agg(
            F.count_if(is_active).alias("active_requests"),
            F.count_if(is_active & (F.col("fec_escala") <= today)).alias(
                "critical_requests"
            ),
        )
    )
    incident_metrics = incidents.groupBy(*keys).agg(
        F.count_if(states.incident_is_blocking()).alias("open_high"),
        F.sum(duration).alias("attention_seconds"),
        F.count(duration).alias("attended"),
        F.sum(prev_month_duration).alias("earlier_seconds"),
        F.count(prev_month_duration).alias("attended_earlier"),
        F.count_if(detected_this_month).alias("detected"),
        F.count_if(detected_this_month & is_resolved).alias("remedied"),
    )
    partials = union_all([request_metrics, incident_metrics])
    return partials, [
        null_to_zero(F.sum(name)).alias(name)
        for name in partials.columns[len(group_by) :]
    ]


def _tile_columns() -> list[Column | str]:
    mean_days = F.try_divide(seconds_to_days(F.col("attention_seconds")), "attended")
    prev_mean_days = F.try_divide(
        seconds_to_days(F.col("earlier_seconds")), "attended_earlier"
    )
    return [
        "active_requests",
        "critical_requests",
        "open_high",
        mean_days.alias("attention_days"),
        (mean_days - prev_mean_days).alias("attention_change"),
        F.try_divide("remedied", "detected").alias("remediation_rate"),
    ]


def compute_attention_time(incidents: DataFrame) -> DataFrame:
    """Compute mean days to resolve per resolution month, with the month-over-month change."""
    monthly = (
        _resolved_with_duration(incidents)
        .groupBy(to_period("fec_actualizacion").alias("period"))
        .agg(
            F.count("*").alias("resolved"),
            seconds_to_days(F.avg("seconds")).alias("mean_days"),
        )
    )
    prev_month = monthly.select(
        next_period("period").alias("period"), F.col("mean_days").alias("before")
    )
    return monthly.join(prev_month, "period", "left").select(
        *monthly.columns, (F.col("mean_days") - F.col("before")).alias("change_days")
    )


def compute_attention_quantiles(incidents: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of days to resolve, per severity."""
    percentiles = F.percentile_approx(
        seconds_to_days(F.col("seconds")), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _resolved_with_duration(incidents)
        .groupBy(null_to_empty("severidad").alias("severidad"))
        .agg(
            F.count("*").alias("resolved"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def remediation_rate(incidents: DataFrame) -> DataFrame:
    """Compute the share of incidents that are now resolved, by detection month."""
    return (
        incidents.where(F.isnotnull("fec_deteccion"))
        .groupBy(to_period("fec_deteccion").alias("period"))
        .agg(
            F.count("*").alias("detected"),
            F.count_if(states.incident_is_resolved()).alias("resolved"),
        )
        .withColumn("remediation_rate", F.col("resolved") / F.col("detected"))
    )


def compute_distribution(
    records: DataFrame, chart_columns: Mapping[str, str]
) -> DataFrame:
    """Compute value counts and shares for each chart, given a mapping of chart name to column."""
    chart_categories = [
        F.struct(F.lit(chart).alias("chart"), null_to_empty(column).alias("category"))
        for chart, column in chart_columns.items()
    ]
    total = records.agg(F.count("*")).scalar()
    return (
        records.select(F.inline(F.array(*chart_categories)))
        .groupBy("chart", "category")
        .agg(F.count("*").alias("records"))
        .withColumn("share", F.col("records") / total)
    )


def compute_owner_workload(requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """Summarize requests, blocking incidents, last activity and status per owner and line."""
    work_items = union_all(
        [
            requests.select(
                F.col("id_responsable").alias("owner_id"),
                "linea_negocio",
                F.col("fec_status").alias("touched_at"),
                states.has_status(codes.BLOCKED).alias("request_is_blocked"),
            ),
            incidents.select(
                F.col("usuario_atencion").alias("owner_id"),
                "linea_negocio",
                F.col("fec_actualizacion").alias("touched_at"),
                states.incident_is_blocking().alias("incident_is_blocking"),
            ),
        ]
    )
    state = (
        F.when(F.bool_or("request_is_blocked"), STATE_BLOCKED)
        .when(F.bool_or("incident_is_blocking"), STATE_ALERT)
        .otherwise(STATE_CLEAR)
    )
    return work_items.groupBy(
        *[null_to_empty(name).alias(name) for name in ("owner_id", "linea_negocio")]
    ).agg(
        F.count("request_is_blocked").alias("requests"),
        F.count_if("incident_is_blocking").alias("open_high"),
        F.max("touched_at").alias("last_activity"),
        state.alias("state"),
    )


def compute_scope_rollup(incidents: DataFrame) -> DataFrame:
    """Roll up incident measures by line, branch, sub-branch and product, with a grand total."""
    measures = {
        "incident_count": F.lit(True),
        "open_count": states.incident_is_open(),
        "open_high": states.incident_is_blocking(),
        "resolved": states.incident_is_resolved(),
    }
    # Pre-aggregate by policy so that the rollup does not expand the raw rows fivefold.
    scope_columns = [null_to_empty(name).alias(name) for name in SCOPE_LEVELS]
    by_policy = incidents.groupBy(
        *scope_columns, empty_to_null("poliza_id_nk").alias("policy")
    ).agg(*[F.count_if(condition).alias(name) for name, condition in measures.items()])
    return (
        by_policy.rollup(*SCOPE_LEVELS)
        .agg(
            (len(SCOPE_LEVELS) - F.bit_count(F.grouping_id())).alias("scope_level"),
            *[F.sum(name).alias(name) for name in measures],
            F.count_distinct("policy").alias("policies"),
        )
        .fillna(ALL_VALUES, list(SCOPE_LEVELS))
        .select("scope_level", *SCOPE_LEVELS, *measures, "policies")
    )


def compute_daily_backlog(
    incidents: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count opened, closed and pending incidents per day and severity, even with no activity."""
    severity = F.when(F.col("severidad").isin(*codes.SEVERITIES), F.col("severidad"))
    open_date = F.to_date("fec_deteccion")
    close_date = F.when(
        states.incident_is_closed(),
        F.greatest(open_date, F.to_date("fec_actualizacion")),
    )
    events = (
        incidents.where(F.isnotnull("fec_deteccion"))
        .select(
            severity.otherwise(OTHER_SEVERITY).alias("severity"),
            F.posexplode(F.array(open_date, close_date)).alias("is_closing", "day"),
        )
        .where(F.col("day") <= end_date)
        # Clamp earlier events to the day before `start_date` to form the opening balance.
        .withColumn("day", F.greatest("day", F.date_sub(F.lit(start_date), 1)))
    )
    date_spine = (
        incidents.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("day"))
        .withColumn("severity", F.explode(F.lit([*codes.SEVERITIES, OTHER_SEVERITY])))
    )
    # Each window partition holds only one row per report day.
    cumulative_window = Window.partitionBy("severity").orderBy("report_date")
    return (
        union_all([events, date_spine])
        .groupBy(F.col("day").alias("report_date"), "severity")
        .agg(
            F.count_if(F.col("is_closing") == 0).alias("opened"),
            F.count_if(F.col("is_closing") == 1).alias("closed"),
        )
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
        )
        .where(F.col("report_date") >= start_date)
    )


def _attention_seconds() -> Column:
    return seconds_between(F.col("fec_deteccion"), F.col("fec_actualizacion"))


def _resolved_with_duration(incidents: DataFrame) -> DataFrame:
    return (
        incidents.where(states.incident_is_resolved())
        .withColumn("seconds", _attention_seconds())
        .where(F.isnotnull("seconds"))
    )
