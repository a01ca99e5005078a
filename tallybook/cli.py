"""Command-line interface for scheduled jobs."""

import argparse
import csv
import importlib
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs import closing, exports, insights, quality, registers
from tallybook.operators.ledger import LEDGER_KEY, compute_period_totals
from tallybook.operators.manifests import parse_manifests
from tallybook.operators.reports import Addresses
from tallybook.registers import EDITABLE_REGISTERS, INCIDENTS, REQUESTS, RULES, USERS
from tallybook.run import Run
from tallybook.schemas import STORED_DOC
from tallybook.scratch import scratch_scope
from tallybook.session import build_session
from tallybook.sources.database import INFORMATION_SCHEMA, Database
from tallybook.sources.dataset import Dataset
from tallybook.sources.landing import (
    CatalogLanding,
    DatasetLanding,
    FolderLanding,
    Landing,
    StackedLanding,
)
from tallybook.sources.manifests import read_manifests
from tallybook.sources.store import Store
from tallybook.streaming.manifests import reconcile_on_arrival

SPARK_CATALOG = "catalog:"

CLI_OPTIONS = {
    "store": {"required": True, "help": "folder in which the jobs keep their tables"},
    "data": {
        "required": True,
        "help": "folder of input tables, each as <name>.parquet",
    },
    "manifests": {"required": True, "help": "a manifest file, or a folder of them"},
    "landing": {
        "required": True,
        "help": "folder with landed_tables.parquet and landed_rows.parquet, a jdbc: URL,"
        f" or '{SPARK_CATALOG}' for the tables in Spark's catalog",
    },
    "database": {
        "required": True,
        "help": "JDBC URL of the database with tables and ledgers",
    },
    "jdbc-properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as user",
    },
    "catalog-query": {
        "default": INFORMATION_SCHEMA,
        "help": "SQL that lists the schema and name of the database's tables",
    },
    "layout": {
        "help": "read --landing as one folder per table, as in insumos_{period}/{tabla}"
    },
    "period": {"help": "only this month, as YYYYMM"},
    "year": {"type": int, "help": "year of the month to close; defaults to the run's"},
    "month": {
        "type": int,
        "help": "month to close, from 1 to 12; defaults to the run's",
    },
    "sender": {"required": True, "help": "address that alerts come from"},
    "recipient": {"required": True, "help": "address that alerts go to"},
    "cc": {"help": "address that gets a copy of alerts"},
    "every": {"help": "keep running and look for files this often, as in '5 minutes'"},
    "documents": {
        "required": True,
        "help": "JSON Lines files of doc_key, entity and body",
    },
    "batch": {
        "required": True,
        "help": "name of this batch; a name is applied only once",
    },
    "to": {"required": True, "help": "new folder for the output"},
    "name": {
        "required": True,
        "help": "a function of tallybook.plans, as in ledger.ledger_summary",
    },
    "run-id": {"help": "defaults to one made from the run time"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "office time in ISO form; defaults to now",
    },
}


@dataclass(frozen=True)
class Invocation:
    """Context for one CLI invocation, with accessors for the resources its options configure."""

    spark: SparkSession
    options: argparse.Namespace
    run: Run

    @property
    def store(self) -> Store:
        """The store specified by --store."""
        return Store(self.spark, self.options.store)

    @property
    def data(self) -> Dataset:
        """The dataset specified by --data."""
        return Dataset(self.spark, self.options.data)

    @property
    def landing(self) -> Landing:
        """The landing zone specified by --landing and --layout."""
        if self.options.landing == SPARK_CATALOG:
            return CatalogLanding(self.spark)
        if self.options.landing.startswith("jdbc:"):
            return self.database(self.options.landing)
        if self.options.layout:
            return FolderLanding(self.options.landing, self.options.layout)
        return DatasetLanding(Dataset(self.spark, self.options.landing))

    def database(self, url: str) -> Database:
        """Return the database at `url`, configured by --jdbc-properties and --catalog-query."""
        properties_file = self.options.jdbc_properties
        properties = json.loads(properties_file.read_text()) if properties_file else {}
        return Database(self.spark, url, properties, self.options.catalog_query)

    @property
    def addresses(self) -> Addresses:
        """The sender, recipient and CC addresses for alerts."""
        return Addresses(self.options.sender, self.options.recipient, self.options.cc)


def import_tables(call: Invocation) -> None:
    """Initialize a store from a dataset's ledger, registers and comments."""
    closing.import_ledger(call.store, call.data.read("control_ledger"))
    registers.import_comments(call.store, call.data.read("request_comments"))
    for register in EDITABLE_REGISTERS.values():
        registers.import_register(call.store, register, call.data.read(register.table))


def prepare(call: Invocation) -> DataFrame:
    """Create an empty ledger for a month if none exists. Defaults to the current month."""
    return closing.prepare_periods(call.store, call.options.period, call.run)


def check(call: Invocation) -> DataFrame:
    """Show tables whose landed row count differs from the manifests, without persisting results."""
    options = call.options
    counts_df = closing.dry_run(
        call.spark, options.manifests, call.landing, options.period
    )
    return counts_df.where("unloaded <> copied").select(
        *LEDGER_KEY, "unloaded", "copied", "problem"
    )


def reconcile(call: Invocation) -> DataFrame:
    """Reconcile manifests against the landed tables and upsert the ledger."""
    options = call.options
    result = closing.reconcile_manifests(
        call.store, options.manifests, call.landing, options.period, call.run
    )
    return compute_period_totals(result.written)


def reconcile_database(call: Invocation) -> DataFrame:
    """Reconcile manifests against a database's tables and upsert the ledgers in that database."""
    options = call.options
    ledger_df = closing.reconcile_in_database(
        call.store,
        options.manifests,
        call.database(options.database),
        options.period,
        call.run,
    )
    return compute_period_totals(ledger_df)


def watch(call: Invocation) -> None:
    """Reconcile manifests that have arrived under a new file name since the last run."""
    options = call.options
    query = reconcile_on_arrival(
        call.store, options.manifests, call.landing, options.every
    )
    query.awaitTermination()


def alert(call: Invocation) -> DataFrame:
    """Draft an alert for each month with discrepancies."""
    outbox = closing.draft_alerts(
        call.store, call.addresses, call.options.period, call.run
    )
    return outbox.select("period", "recipient", "subject").distinct()


def report(call: Invocation) -> None:
    """Write text and HTML reports for each month with discrepancies."""
    closing.write_reports(call.store, call.options.to, call.options.period, call.run)


def purge(call: Invocation) -> DataFrame:
    """Write a dataset's reloaded tables without superseded loads, and reconcile them again."""
    manifests_df = parse_manifests(read_manifests(call.spark, call.options.manifests))
    return closing.purge_and_reverify(
        call.store, manifests_df, StackedLanding.of(call.data), call.run
    )


def merge(call: Invocation) -> DataFrame:
    """Merge a dataset's submitted results into the ledger."""
    merged = closing.merge_submissions(
        call.store, call.data.read("ledger_submissions"), call.run
    )
    return merged.groupBy("outcome").count()


def close(call: Invocation) -> DataFrame:
    """Prepare, reconcile and alert in one restartable run, for one month or all manifests."""
    options = call.options
    return closing.close_months(
        call.store,
        options.manifests,
        call.landing,
        call.addresses,
        (),
        call.run,
        options.period,
    )


def close_month(call: Invocation) -> DataFrame:
    """Close the given month regardless of manifest file names, and show its discrepancies."""
    options = call.options
    year_month = (call.options.year, call.options.month)
    closed = closing.close_stated_month(
        call.store,
        options.manifests,
        call.landing,
        call.addresses,
        *year_month,
        call.run,
    )
    return closed.where("alerted").select(
        *LEDGER_KEY, "unloaded", "copied", "observaciones"
    )


def load_documents(call: Invocation) -> None:
    """Load archived JSON documents into the registers."""
    docs = call.spark.read.json(call.options.documents, STORED_DOC, mode="FAILFAST")
    for register in EDITABLE_REGISTERS.values():
        registers.load_documents(call.store, register, docs, call.run.id)


def apply_calls(call: Invocation) -> None:
    """Apply a dataset's register calls: record changes first, then scope edits and comments."""
    calls = call.data.read("register_calls")
    batch = call.options.batch
    for register in EDITABLE_REGISTERS.values():
        registers.apply_calls(call.store, register, calls, batch)
    registers.apply_scope_edits(call.store, calls, batch)
    registers.append_comments(call.store, calls, batch)


def validate(call: Invocation) -> DataFrame:
    """Validate landed rows, assign new incidents, and publish rows that are not quarantined."""
    store = call.store
    run = call.run
    period = call.options.period
    rows = call.data.read("landed_rows")
    rules = store.register(RULES).read()
    quality.triage_findings(
        store, rows, rules, store.register(USERS).read(), run, period=period
    )
    incidents = store.register(INCIDENTS).read()
    return quality.run_quality_cycle(store, rows, rules, incidents, run, period=period)


def preview_rules(call: Invocation) -> DataFrame:
    """Show which rows a dataset's pending rule changes would quarantine or release."""
    rows = call.data.read("landed_rows")
    calls = call.data.read("register_calls")
    rules = call.store.register(RULES).read()
    return quality.preview_rule_changes(
        rows, rules, calls, call.run, period=call.options.period
    )


def recheck(call: Invocation) -> DataFrame:
    """Close tax ID incidents whose invalid value is absent from the policy's latest month."""
    checked = quality.close_reprocessed_incidents(
        call.store, call.data.read("landed_rows"), call.run
    )
    return checked.groupBy("closed").count()


def dashboard(call: Invocation) -> DataFrame:
    """Refresh the dashboard tiles for all filter combinations, and show the headline metrics."""
    requests, incidents = (
        call.store.register(register).read() for register in (REQUESTS, INCIDENTS)
    )
    insights.refresh_scope_tiles(call.store, requests, incidents, call.run)
    return insights.refresh_headline(call.store, requests, incidents, call.run)


def export(call: Invocation) -> None:
    """Export the four registers as CSV."""
    store, output_dir = call.store, call.options.to
    exports.export_incidents(
        store.register(INCIDENTS).read(), f"{output_dir}/incidents", call.run.time
    )
    exports.export_requests(store.register(REQUESTS).read(), f"{output_dir}/requests")
    exports.export_rules(store.register(RULES).read(), f"{output_dir}/rules")
    exports.export_users(store.register(USERS).read(), f"{output_dir}/users")


def plan(call: Invocation) -> DataFrame:
    """Run a predefined query on a dataset."""
    module_name, _, function_name = call.options.name.partition(".")
    query = getattr(
        importlib.import_module(f"tallybook.plans.{module_name}"), function_name
    )
    return query(call.spark, call.options.data)


JDBC = ("jdbc-properties", "catalog-query")
LOAD_OPTIONS = ("manifests", "landing", "layout", *JDBC)
EMAIL_ADDRESS_OPTIONS = ("sender", "recipient", "cc")
COMMAND_OPTIONS: dict[Callable[[Invocation], DataFrame | None], tuple[str, ...]] = {
    import_tables: ("store", "data"),
    prepare: ("store", "period"),
    check: (*LOAD_OPTIONS, "period"),
    reconcile: ("store", *LOAD_OPTIONS, "period"),
    reconcile_database: ("store", "manifests", "database", *JDBC, "period"),
    watch: ("store", *LOAD_OPTIONS, "every"),
    alert: ("store", *EMAIL_ADDRESS_OPTIONS, "period"),
    report: ("store", "to", "period"),
    purge: ("store", "manifests", "data"),
    merge: ("store", "data"),
    close: ("store", *LOAD_OPTIONS, *EMAIL_ADDRESS_OPTIONS, "period"),
    close_month: ("store", *LOAD_OPTIONS, *EMAIL_ADDRESS_OPTIONS, "year", "month"),
    load_documents: ("store", "documents"),
    apply_calls: ("store", "data", "batch"),
    validate: ("store", "data", "period"),
    preview_rules: ("store", "data", "period"),
    recheck: ("store", "data"),
    dashboard: ("store",),
    export: ("store", "to"),
    plan: ("name", "data"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print its full result, if any, as CSV or write it to --to as Parquet."""
    parser = argparse.ArgumentParser(prog="tallybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in COMMAND_OPTIONS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in (*option_names, "run-id", "run-time"):
            subparser.add_argument(f"--{option}", **CLI_OPTIONS[option])
        if command.__annotations__["return"] is DataFrame:
            subparser.add_argument("--to", help="new folder for the result as Parquet")
    options = parser.parse_args(argv)

    run = Run.start(options.run_id, options.run_time)
    with scratch_scope():
        result = options.command(Invocation(spark or build_session(), options, run))
        if result is not None and options.to:
            result.write.parquet(options.to)
        elif result is not None:
            writer = csv.writer(sys.stdout, lineterminator="\n")
            writer.writerow(result.columns)
            writer.writerows(result.toLocalIterator())
