"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from smelthouse.storage.files import Location
from smelthouse.storage.parquet import write_parquet

# Maps each shared checkpoint directory to this process's scratch folder inside it.
_app_folders: dict[str, str] = {}
_lock = threading.Lock()

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_scope_exit_stack: ContextVar[ExitStack | None] = ContextVar("scope_exit", default=None)

# Without this setting, shuffle files remain until the JVM garbage-collects their query.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage and gives the optimizer size statistics for planning broadcast joins.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables.

    Each step's shuffle files are cleaned up as soon as that step is written.
    """
    path = new_scratch_path(spark, "result")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            return _write_and_read_back(compute(), path)
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``.

    It lasts until the surrounding :func:`scratch_scope` ends, or else until the application does.
    """
    return f"{_scope_folder.get() or _get_or_create_app_folder(spark)}/{prefix}-{uuid4().hex}"


def new_app_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir`` that lasts until the application ends."""
    return f"{_get_or_create_app_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch tables on exit, so that streaming jobs don't accumulate them."""
    folder = new_scratch_path(spark, "scope")
    with ExitStack() as exit_stack:
        exit_stack.callback(Location(spark, folder).remove)
        exit_stack.callback(_scope_folder.reset, _scope_folder.set(folder))
        exit_stack.callback(_scope_exit_stack.reset, _scope_exit_stack.set(exit_stack))
        yield


def register_scratch_cleanup(
    spark: SparkSession, cleanup: Callable[[], object]
) -> None:
    """Register ``cleanup`` to run just before the current scope's scratch files are deleted.

    Outside a scope, it runs on application exit.
    """
    if exit_stack := _scope_exit_stack.get():
        exit_stack.callback(cleanup)
    else:
        atexit.register(lambda: spark.sparkContext._jsc and cleanup())


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_or_create_app_folder(spark: SparkSession) -> str:
    with _lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _app_folders:
            folder = Location(spark, f"{checkpoint_dir}/smelthouse-{uuid4().hex}")
            folder.make_folder()
            folder.remove_on_exit()
            _app_folders[checkpoint_dir] = folder.absolute()
        return _app_folders[checkpoint_dir]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smelthouse-"))
    return sc.getCheckpointDir()
