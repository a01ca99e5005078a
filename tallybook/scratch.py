"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallybook.files import Folder
from tallybook.session import get_checkpoint_dir, local_folder


class _ScratchDir(Folder):
    """A unique directory for one intermediate result. The library deletes no other directories."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "step"))

    def discard(self) -> None:
        self._fs.delete(self._new_path(self.path), True)

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self._new_path(self.path))


_scratch_scope: ContextVar[list[_ScratchDir] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. The setting is optional only in local mode."""
    return get_checkpoint_dir(spark) or local_folder(spark.sparkContext.master)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{scratch_root(spark)}/tallybook-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to shared storage as Parquet and read it back.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size
    statistics. The files are deleted when the enclosing `scratch_scope` exits, or on application
    exit if there is no scope.
    """
    scratch_dir = _ScratchDir(df.sparkSession)
    scope = _scratch_scope.get()
    df.write.parquet(scratch_dir.path)
    if scope is None:
        scratch_dir.discard_on_exit()
    else:
        scope.append(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete files materialized in the block on exit, so long-running jobs don't leak storage."""
    scratch_dirs: list[_ScratchDir] = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()
