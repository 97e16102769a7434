"""Spark session configuration, shared scratch storage and concurrent execution of independent actions."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from adtally.sources.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets a task write to both the accepted and quarantine tables without sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # A refresh generates more classes than the default cache size of 100, and a stream reuses them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_contexts_with_package = WeakSet()
_temp_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("working_tables")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("adtally").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, which all executors share."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/adtally-{label}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return spark.sparkContext.getCheckpointDir()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, so they can import it even if it is installed only on the driver."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    # A package imported from an archive was already distributed with --py-files.
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.publish(path, buffer.getvalue())
    sc.addPyFile(fs.uri(path))
    _contexts_with_package.add(sc)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in shared scratch storage and read it back.

    This truncates the lineage and survives executor loss. It also gives the planner an actual size, so
    a join broadcasts the table only if it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    _temp_tables.get([]).append((rows.sparkSession, path))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_with_cleanup(
    job: Callable[[], DataFrame], save: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Run ``job`` and store its result with ``save``. Delete the tables ``job`` materialized, even on failure."""
    created_tables = []
    context = copy_context()
    context.run(_temp_tables.set, created_tables)
    try:
        return save(context.run(job))
    finally:
        for spark, path in created_tables:
            HadoopFileSystem(spark, path).remove_folder(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
