"""Helper for starting streaming queries that write micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallybook.scratch import scratch_scope
from tallybook.session import ROCKSDB_STATE_STORE_CONF, session_settings
from tallybook.sources.store import Store
from tallybook.sources.tables import micro_batch_name


def start_stream(
    store: Store,
    stream_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and name to `write_batch`.

    With a `trigger_interval` such as '5 minutes', the query keeps running; otherwise it processes
    the available data and stops. Checkpoints are written to `store`. After a failure Spark replays
    the unfinished batch under the same name, so `write_batch` must be idempotent. State is kept in
    RocksDB unless the session configures another state store provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, micro_batch_name(stream_name, batch_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    spark = stream_df.sparkSession
    state_store_conf = {
        key: spark.conf.get(key, None) or value
        for key, value in ROCKSDB_STATE_STORE_CONF.items()
    }
    with session_settings(spark, state_store_conf):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", store.path(f"checkpoints/{stream_name}"))
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )
