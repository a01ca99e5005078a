"""Shared pytest fixtures for the Spark session, stores and datasets."""

import os
from pathlib import Path

import pytest

from tallybook.session import local_session
from tallybook.sources.store import Store
from tests.awkward_dataset import write_edge_case_dataset, write_empty_dataset
from tests.comparison import connect_duckdb

GENERATED_DATASETS = ("awkward", "empty")

# Datasets to run the queries against. Each is generated or is a subdirectory of TEST_DATA_DIR.
DATASETS = os.environ.get("TEST_DATASETS", "sf0.01,awkward").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = local_session(4, {"spark.sql.warehouse.dir": str(warehouse)})
    session.sparkContext.setLogLevel("OFF")
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session._jvm.System.setProperty("derby.stream.error.file", str(derby_log))
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast joins and partition coalescing to mimic plans for large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def most_tasks(spark):
    """Return a function that gets the maximum task count across the stages of a job group."""
    tracker = spark.sparkContext.statusTracker()

    def get_max_stage_tasks(job_group):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return max(stage.numTasks for stage in stages if stage)

    return get_max_stage_tasks


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("empty")
    write_empty_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session", params=DATASETS)
def data_dir(request):
    if request.param in GENERATED_DATASETS:
        return request.getfixturevalue(f"{request.param}_dir")
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)
