"""Streaming reconciliation of incoming manifests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tallybook import schemas
from tallybook.jobs.closing import accepted_results, periods_in, upsert_ledger
from tallybook.operators.ledger import LEDGER_KEY, rebalance_by_period
from tallybook.operators.manifests import PRECEDENCE
from tallybook.operators.projection import select_max_per_key
from tallybook.run import Run
from tallybook.session import get_small_file_conf, read_stream_with_conf
from tallybook.sources.landing import Landing
from tallybook.sources.manifests import number_lines, stream_manifests
from tallybook.sources.store import Store
from tallybook.streaming.runner import start_stream

LATEST_RESULTS_TABLE = "standing_results"
LATEST_RESULT_SCHEMA = StructType(
    [
        *schemas.LEDGER.fields,
        StructField("source_file", schemas.TEXT),
        StructField("arrived_at", schemas.TIMESTAMP),
    ]
)


def reconcile_on_arrival(
    store: Store,
    inbox_dir: str,
    landing: Landing,
    trigger_interval: str | None = None,
    **source_options: str
) -> StreamingQuery:
    """Upsert the ledger from each manifest file that arrives in `inbox_dir`, including late files.

    The ledger does not record a row's source file, so the stream tracks the latest result per key
    in a separate table. Stale results from out-of-order files are dropped there and never reach the
    ledger. A row's `fecha_ejecucion` is the arrival time of its file.

    Corrections must use a new file name. Overwriting an already processed file is only picked up by
    `reconcile_manifests`.
    """
    latest_table = store.table(LATEST_RESULTS_TABLE, LATEST_RESULT_SCHEMA, ["period"])

    def write_batch(raw_lines_df: DataFrame, batch_name: str) -> None:
        results_df = (
            accepted_results(
                store, number_lines(raw_lines_df), landing, Run.start(batch_name)
            )
            .withColumn("fecha_ejecucion", F.col("arrived_at"))
            .select(*LATEST_RESULT_SCHEMA.names)
        )
        periods = periods_in(results_df)
        candidates_df = results_df.unionByName(latest_table.read(periods))
        latest_df = select_max_per_key(
            candidates_df, LEDGER_KEY, [*PRECEDENCE, "run_id"]
        )
        latest_table.overwrite_partitions(rebalance_by_period(latest_df))
        upsert_ledger(
            store, latest_table.read(periods).where(F.col("run_id") == batch_name)
        )

    lines_df = read_stream_with_conf(
        store.spark,
        get_small_file_conf(store.spark),
        lambda spark: stream_manifests(spark, inbox_dir, **source_options),
    )
    return start_stream(
        store, "manifest_stream", lines_df, write_batch, trigger_interval
    )
