"""Create and clean up intermediate tables in shared storage that survives executor loss.

Each table is deleted when the innermost `run_scope` that created it exits, or at process exit if
there is no scope. Only data created here, under a unique name, is deleted.
"""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from dayzero.sources.folders import Folder

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

CleanupCallbacks = list[Callable[[], object]]
_RUN_CLEANUPS: ContextVar[CleanupCallbacks] = ContextVar("owner")
_PROCESS_CLEANUPS: CleanupCallbacks = []


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it up for `DataFrame.checkpoint` if needed.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="dayzero-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


@contextmanager
def run_scope() -> Iterator[None]:
    """Clean up the block's intermediate tables and checkpoints on exit, even after an error.

    DataFrames and studies created in the block may depend on that data, so write or collect their
    results before it exits. Scopes can be nested and are isolated between threads.
    """
    removals: CleanupCallbacks = []
    token = _RUN_CLEANUPS.set(removals)
    try:
        yield
    finally:
        _RUN_CLEANUPS.reset(token)
        _run_cleanups(removals)


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a cleanup callback with the current scope, or for process exit if there is none."""
    _RUN_CLEANUPS.get(_PROCESS_CLEANUPS).append(callback)


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, to be deleted when the run ends."""
    folder = Folder(
        spark, f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    register_cleanup(folder.delete)
    return folder.path


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path inside a new `run_scope`."""
    with run_scope():
        yield fresh_path(spark, purpose)


def written(frame: DataFrame, path: str) -> DataFrame:
    """Materialize the DataFrame to a new Parquet directory and read it back.

    Unlike a cache, the copy survives executor loss and gives the optimizer accurate size stats.
    """
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_to_temp(frame: DataFrame) -> DataFrame:
    """Materialize to temporary Parquet, for large DataFrames that benefit from column pruning."""
    return written(frame, fresh_path(frame.sparkSession, "rows"))


def pinned(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage so it can be reused without recomputation."""
    spark = frame.sparkSession
    ensure_checkpoint_dir(spark)
    checkpointed = frame.checkpoint()
    location = (
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    register_cleanup(Folder(spark, location).delete)
    return checkpointed


def _run_cleanups(removals: CleanupCallbacks) -> None:
    """Run cleanup callbacks in LIFO order. I/O and Spark errors are logged rather than raised."""
    failures = []
    while removals:
        try:
            removals.pop()()
        except (OSError, Py4JError, PySparkException) as error:
            failures.append(error)
    if failures:
        log.warning(
            "%d intermediate tables were left behind: %s", len(failures), failures[0]
        )


atexit.register(_run_cleanups, _PROCESS_CLEANUPS)
