"""Scratch storage for intermediate results, kept in a shared directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from types import TracebackType
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fenceline.runtime.files import HadoopPath, escape_glob, build_writer
from fenceline.runtime.session import is_local

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fenceline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


class Scratch:
    """A temporary directory for intermediate results, under the checkpoint directory unless `parent` is given.

    When used as a context manager, it is deleted on exit. Otherwise it is deleted with the enclosing
    `scratch_scope` or, if there is none, when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self.path = f"{parent or _scope.get() or get_checkpoint_dir(spark)}/fenceline-{uuid4().hex}"
        self._folder = HadoopPath(spark, self.path)
        self._folder.make_folder()
        if parent or not _scope.get():
            self._folder.file_system.deleteOnExit(self._folder.path)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back.

        This truncates the lineage and gives the planner accurate size statistics, so a join
        broadcasts the result only if it is below the session's broadcast threshold.
        """
        path = f"{self.path}/{uuid4().hex}"
        build_writer(df).parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._folder.file_system.delete(self._folder.path, True)
        self._folder.file_system.cancelDeleteOnExit(self._folder.path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scratch]:
    """Open a scope that, on exit, deletes all intermediate tables and temporary lakes created within it.

    Lazy results may depend on those tables, so write or collect them before the block ends.
    """
    with Scratch(spark) as scratch:
        token = _scope.set(scratch.path)
        try:
            yield scratch
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize `df` with `Scratch.store`. The default directory outlives the call so lazy results can read it."""
    return (scratch or Scratch(df.sparkSession)).store(df)
