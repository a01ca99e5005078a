"""Plans that run the streaming jobs until all available data has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators.ledger import add_difference_column
from tallybook.operators.rules import RuleSet
from tallybook.operators.views import flatten_incidents
from tallybook.plans.closing import store_with_ledger
from tallybook.plans.manifests import restored_inbox
from tallybook.plans.registers import create_store_with_register
from tallybook.plans.settings import SNAPSHOT_RUN
from tallybook.registers import INCIDENTS
from tallybook.run import Run
from tallybook.sources.dataset import Dataset
from tallybook.sources.landing import DatasetLanding
from tallybook.sources.store import Store
from tallybook.streaming import landing, manifests, registers


def reconcile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each manifest file as it arrives, and return the resulting ledger."""
    data = Dataset(spark, data_dir)
    store = store_with_ledger(data)
    inbox = restored_inbox(data)
    manifests.reconcile_on_arrival(
        store, inbox, DatasetLanding(data)
    ).awaitTermination()
    return add_difference_column(store.ledger.read())


def landed_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running row count per table during the monthly load."""
    store = Store.temporary(spark)
    landed_df = Dataset(spark, data_dir).stream("landed_rows")
    landing.count_landing_rows(store, landed_df).awaitTermination()
    return landing.live_counts(store).read()


def rule_findings_stream(
    spark: SparkSession, data_dir: str, run: Run = SNAPSHOT_RUN
) -> DataFrame:
    """Validate rows as they land, store the findings, and return the daily counts per rule."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    rules = RuleSet(data.read("quality_rules"), run.time)
    landing.validate_landing_rows(
        store, data.stream("landed_rows"), rules
    ).awaitTermination()
    return landing.daily_findings(store).read()


def incident_register_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed calls into the incident register, handling late and duplicate calls."""
    data = Dataset(spark, data_dir)
    store = create_store_with_register(data, INCIDENTS)
    calls_df = data.stream("register_calls")
    queries = [
        registers.quarantine_invalid_calls(store, INCIDENTS, calls_df),
        registers.start_register_upsert_stream(store, INCIDENTS, calls_df),
    ]
    for query in queries:
        query.awaitTermination()
    return flatten_incidents(store.register(INCIDENTS).read())


def request_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each request's comment count and latest comment as comments arrive."""
    store = Store.temporary(spark)
    comments_df = Dataset(spark, data_dir).stream("request_comments")
    registers.start_comment_activity_stream(store, comments_df).awaitTermination()
    return registers.get_activity_table(store).read()
