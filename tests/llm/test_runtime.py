"""Tests for shipping the package to Spark executors."""

import zipfile
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakSet

from tallybook.llm import runtime


def test_concurrent_jobs_ship_package_once(spark, monkeypatch):
    shipped_paths = []
    monkeypatch.setattr(runtime, "_supplied_contexts", WeakSet())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", shipped_paths.append)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(runtime.ship_library, [spark] * 4))

    [archive_path] = shipped_paths
    with zipfile.ZipFile(archive_path.removeprefix("file:")) as archive:
        assert "tallybook/llm/runtime.py" in archive.namelist()
