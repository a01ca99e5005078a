"""Tests for streaming jobs with late and duplicate input, restarts, and mid-batch failures."""

import json
import os
from contextlib import contextmanager
from datetime import timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallybook.files import Folder
from tallybook.jobs.registers import apply_calls, calls_quarantine_name, import_register
from tallybook.operators.changes import BulkEdit, changes_from_calls
from tallybook.operators.comments import request_activity
from tallybook.operators.loads import summarize_load_progress
from tallybook.operators.rules import RuleSet
from tallybook.registers import INCIDENTS
from tallybook.schemas import INCIDENT, LANDED_ROW, REGISTER_CALL, RULE, TABLES
from tallybook.sources.dataset import Dataset
from tallybook.streaming import landing, manifests, registers
from tests.awkward_dataset import RowGenerator
from tests.frames import NOW, create_arrow_table, create_df, collect_sorted_tuples

SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture
def data(spark, tmp_path):
    return Dataset(spark, str(tmp_path))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds a Parquet file to a dataset table.

    Each file's modification time is one year earlier than that of the previous file.
    """
    mtime_years = iter(range(40, 0, -1))

    def add_file(table_name, rows):
        file = tmp_path / f"{table_name}.parquet" / f"{uuid4().hex}.parquet"
        file.parent.mkdir(exist_ok=True)
        pq.write_table(create_arrow_table(TABLES[table_name], rows), file)
        os.utime(file, (0, next(mtime_years) * SECONDS_PER_YEAR))

    return add_file


@contextmanager
def crash_after_commit_to(table_name):
    """Fail the stream after the given table commits but before Spark checkpoints the batch."""
    original_publish = Folder.publish_text

    def publish_then_crash(folder, name, text):
        original_publish(folder, name, text)
        if folder.path.endswith(table_name):
            raise ConnectionError("lost the cluster")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Folder, "publish_text", publish_then_crash)
        with pytest.raises(StreamingQueryException, match="lost the cluster"):
            yield


def test_live_counts_match_batch_counts(store, data, deliver):
    rows = list(RowGenerator(seed=5).landed_rows())
    for file_index in range(3):
        deliver("landed_rows", rows[file_index::3])
    stream_df = data.stream("landed_rows", maxFilesPerTrigger="1")
    with crash_after_commit_to("live_counts"):
        landing.count_landing_rows(store, stream_df).awaitTermination()
    landing.count_landing_rows(store, stream_df).awaitTermination()
    assert collect_sorted_tuples(
        landing.live_counts(store).read()
    ) == collect_sorted_tuples(summarize_load_progress(data.read("landed_rows")))


@pytest.mark.parametrize("last_written", ["streamed_findings", "daily_findings"])
def test_streamed_findings_are_written_exactly_once(
    spark, store, data, deliver, last_written
):
    generator = RowGenerator(seed=4)
    rows = list(generator.landed_rows())
    rules = RuleSet(create_df(spark, RULE, generator.quality_rules()), NOW)
    deliver("landed_rows", rows[:300])
    with crash_after_commit_to(last_written):
        landing.validate_landing_rows(
            store, data.stream("landed_rows"), rules
        ).awaitTermination()
    deliver("landed_rows", rows[300:])
    landing.validate_landing_rows(
        store, data.stream("landed_rows"), rules
    ).awaitTermination()

    expected_df = rules.findings(data.read("landed_rows"))
    assert (
        collect_sorted_tuples(
            landing.streamed_findings(store).read(), *expected_df.columns
        )
        == collect_sorted_tuples(expected_df)
        != []
    )
    totals_df = (
        landing.daily_findings(store).read().groupBy("id_incidencia").sum("findings")
    )
    assert collect_sorted_tuples(totals_df) == collect_sorted_tuples(
        expected_df.groupBy("id_incidencia").count()
    )


def test_register_stream_matches_batch_with_late_and_duplicate_calls(
    spark, store, data, deliver
):
    generator = RowGenerator(seed=6)
    initial_df = create_df(spark, INCIDENT, generator.incidents())
    calls_newest_first = sorted(
        generator.register_calls(), key=lambda call: call["received_at"], reverse=True
    )
    deliver("register_calls", calls_newest_first[:1_200])
    calls_df = data.stream("register_calls")
    import_register(store, INCIDENTS, initial_df)
    with crash_after_commit_to(INCIDENTS.table):
        registers.start_register_upsert_stream(
            store, INCIDENTS, calls_df
        ).awaitTermination()
    registers.quarantine_invalid_calls(store, INCIDENTS, calls_df).awaitTermination()
    deliver("register_calls", calls_newest_first[800:])
    registers.start_register_upsert_stream(
        store, INCIDENTS, calls_df
    ).awaitTermination()
    registers.quarantine_invalid_calls(store, INCIDENTS, calls_df).awaitTermination()

    changes_df = changes_from_calls(data.read("register_calls"), INCIDENTS)
    assert collect_sorted_tuples(
        store.register(INCIDENTS).read()
    ) == collect_sorted_tuples(BulkEdit(INCIDENTS, initial_df, changes_df).state)
    invalid_df = (
        changes_df.where("reason IS NOT NULL").select("call_id", "reason").distinct()
    )
    assert collect_sorted_tuples(
        store.quarantined(calls_quarantine_name(INCIDENTS)), "call_id", "reason"
    ) == collect_sorted_tuples(invalid_df)


def test_register_stream_preserves_commits_from_other_jobs_between_runs(
    spark, store, data, deliver
):
    def make_call(call_id, operation, key, text):
        body = dict.fromkeys(INCIDENTS.required, text) | {
            "id_bitacora": key,
            "valores": {},
        }
        return (
            call_id,
            NOW + timedelta(minutes=call_id),
            "incident",
            operation,
            key,
            json.dumps(body),
        )

    def run_stream():
        registers.start_register_upsert_stream(
            store, INCIDENTS, data.stream("register_calls")
        ).awaitTermination()

    early_calls = [
        make_call(1, "create", "A", "old"),
        make_call(2, "update", "A", "streamed"),
    ]
    deliver("register_calls", [*early_calls, make_call(3, "delete", "B", "too early")])
    run_stream()
    manual_calls = [
        make_call(4, "update", "A", "edited"),
        make_call(5, "create", "B", "new"),
    ]
    apply_calls(
        store, INCIDENTS, create_df(spark, REGISTER_CALL, manual_calls), "by hand"
    )

    later_calls = [
        make_call(6, "delete", "A", ""),
        make_call(7, "update", "B", "updated"),
    ]
    deliver("register_calls", [*later_calls, make_call(8, "update", "C", "nobody")])
    with crash_after_commit_to("incidents_bases"):
        run_stream()
    run_stream()

    records_df = store.register(INCIDENTS).read()
    assert collect_sorted_tuples(
        records_df, "id_bitacora", "descripcion_error", "activo"
    ) == [
        ("A", "edited", False),
        ("B", "updated", True),
    ]
    unmatched_df = store.quarantined(registers.unmatched_quarantine_name(INCIDENTS))
    assert collect_sorted_tuples(unmatched_df, "call_id", "record_key") == [
        (3, "B"),
        (8, "C"),
    ]


def test_landing_streams_read_table_partitioned_by_period(spark, store, data, tmp_path):
    generator = RowGenerator(seed=4)
    landed_df = create_df(spark, LANDED_ROW, generator.landed_rows()).where(
        "period <> ''"
    )
    landed_df.coalesce(1).write.partitionBy("period").parquet(
        str(tmp_path / "landed_rows.parquet")
    )
    rules = RuleSet(create_df(spark, RULE, generator.quality_rules()), NOW)

    landing.count_landing_rows(store, data.stream("landed_rows")).awaitTermination()
    landing.validate_landing_rows(
        store, data.stream("landed_rows"), rules
    ).awaitTermination()
    assert collect_sorted_tuples(
        landing.live_counts(store).read()
    ) == collect_sorted_tuples(summarize_load_progress(landed_df))
    expected_df = rules.findings(landed_df)
    assert collect_sorted_tuples(
        landing.streamed_findings(store).read(), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_activity_stream_matches_batch(store, data, deliver):
    comments = list(RowGenerator(seed=7).request_comments())
    for file_index in range(2):
        deliver("request_comments", comments[file_index::2])
        registers.start_comment_activity_stream(
            store, data.stream("request_comments")
        ).awaitTermination()
    assert collect_sorted_tuples(
        registers.get_activity_table(store).read()
    ) == collect_sorted_tuples(request_activity(data.read("request_comments")))
