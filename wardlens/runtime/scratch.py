"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlens.runtime.filesystem import TemporaryFolder
from wardlens.runtime.sizing import is_small_input

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the enclosing scope or the application exits."""
    folder = TemporaryFolder(spark, shared_root(spark), purpose)
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that streaming jobs don't accumulate them."""
    with _track_temporary_folders() as created_folders:
        try:
            yield
        finally:
            for folder in created_folders:
                folder.discard()


class IterationScratch:
    """Scratch space for a loop in which each iteration reads only the previous one's output."""

    def __init__(self) -> None:
        self._previous: list[TemporaryFolder] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Run one iteration, then delete the previous iteration's scratch tables."""
        with _track_temporary_folders() as created_folders:
            yield
        for folder in self._previous:
            folder.discard()
        self._previous = created_folders
        if (scope_folders := _scope.get()) is not None:
            scope_folders += created_folders


@contextmanager
def _track_temporary_folders() -> Iterator[list[TemporaryFolder]]:
    created_folders: list[TemporaryFolder] = []
    token = _scope.set(created_folders)
    try:
        yield created_folders
    finally:
        _scope.reset(token)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back with ``spark`` (default: its session).

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it allows downstream column
    pruning and gives the optimizer accurate size statistics.
    """
    spark = spark or frame.sparkSession
    path = f"{scratch_folder(spark, 'stage')}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_if_needed(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` for reuse, unless its input is small enough to recompute cheaply."""
    return frame if is_small_input(frame) else materialize(frame)
