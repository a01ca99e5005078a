"""Streaming row counts and validation for the landing area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.text import null_to_empty
from tallybook.operators.loads import summarize_load_progress
from tallybook.operators.reconcile import TABLE_KEY
from tallybook.operators.rules import ROW_KEY_COLUMNS, RuleSet
from tallybook.schemas import BIGINT, INT, TEXT, TIMESTAMP, record
from tallybook.sources.store import Store
from tallybook.sources.tables import KeyedTable, Table
from tallybook.streaming.runner import start_stream

LIVE_COUNT_SCHEMA = record(
    period=TEXT,
    tabla=TEXT,
    copied=BIGINT,
    latest_load=INT,
    first_loaded_at=TIMESTAMP,
    last_loaded_at=TIMESTAMP,
)
DAILY_FINDINGS_SCHEMA = record(
    load_day=TEXT, id_incidencia=TEXT, severidad=TEXT, findings=BIGINT
)


def live_counts(store: Store) -> KeyedTable:
    """Return the table of row counts maintained by `count_landing_rows`."""
    return store.keyed_table("live_counts", TABLE_KEY, LIVE_COUNT_SCHEMA)


def streamed_findings(store: Store) -> Table:
    """Return the table of findings written by `validate_landing_rows`."""
    return store.table("streamed_findings", partition_by=["batch"])


def daily_findings(store: Store) -> Table:
    """Return the table of finding counts per UTC day and rule, updated by `validate_landing_rows`."""
    return store.table("daily_findings", DAILY_FINDINGS_SCHEMA)


def count_landing_rows(
    store: Store, landing_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a running row count per table from a stream of landed rows.

    There is no watermark, since late rows must always be counted. State is one row per table.
    """
    table = live_counts(store)
    return start_stream(
        store,
        "live_counts",
        summarize_load_progress(landing_df),
        lambda df, _: table.upsert(df),
        trigger_interval,
    )


def validate_landing_rows(
    store: Store,
    landing_df: DataFrame,
    rules: RuleSet,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Validate a stream of landed rows, write the findings and update the daily counts."""
    findings_table = streamed_findings(store)
    daily_table = daily_findings(store)
    group_columns = DAILY_FINDINGS_SCHEMA.names[:-1]

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if daily_table.has_batch(batch_name):
            return
        findings_table.overwrite_partitions(
            rules.judge(batch_df).withColumn("batch", F.lit(batch_name))
        )
        load_day = null_to_empty(F.to_date("loaded_at").cast("string"))
        new_findings_df = findings_table.read([batch_name]).withColumns(
            {"load_day": load_day, "findings": F.lit(1)}
        )
        counts_df = daily_table.read().unionByName(
            new_findings_df.select(*DAILY_FINDINGS_SCHEMA.names)
        )
        daily_table.overwrite(
            counts_df.groupBy(*group_columns).agg(F.sum("findings").alias("findings")),
            batch_name,
        )

    # Spark cannot push filters or column pruning down from foreachBatch, so apply them upstream.
    candidates_df = rules.suspects(landing_df, keep=[*ROW_KEY_COLUMNS, "loaded_at"])
    return start_stream(
        store, "validation", candidates_df, write_batch, trigger_interval
    )
