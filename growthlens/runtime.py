"""Spark session setup, shared scratch storage and concurrent submission of independent jobs."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Reuse compiled code across a job's many queries and across stream restarts.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 6

# Reference count of active `session_default` contexts per session and config key.
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_override_lock = threading.Lock()

# Scratch folders allocated in the innermost active `released_scratch` context.
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    return (
        SparkSession.builder.appName("growthlens")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is accessible to all executors and survives executor loss.

    The path is under `spark.checkpoint.dir`. Only a local session may leave that unset, in which case
    it falls back to a temporary folder that is deleted when the Python process exits.
    """
    folder = f"{_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def released_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every `scratch_folder` that this thread allocated inside the context.

    Lazily evaluated results may read from these folders, so write or show them before the context exits.
    """
    folders: list[str] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            fs, path = _get_filesystem_and_path(spark, folder)
            fs.delete(path, True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a new shared folder for a job's intermediate tables and delete it on exit."""
    folder = scratch_folder(spark, purpose)
    fs, path = _get_filesystem_and_path(spark, folder)
    if fs.exists(path) or not fs.mkdirs(path):
        raise OSError(f"Could not create {folder} as a new folder.")
    try:
        yield folder
    finally:
        fs.delete(path, True)


def _shared_folder(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_scratch_dir().name


def _get_filesystem_and_path(
    spark: SparkSession, folder: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


@cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="growthlens-", ignore_cleanup_errors=True)


@contextmanager
def session_default(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless the session already sets it. Contexts may overlap across threads."""
    with _conf_override_lock:
        uses_default = (
            _conf_override_counts[spark, name] > 0 or spark.conf.get(name, None) is None
        )
        if uses_default:
            _conf_override_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        if uses_default:
            with _conf_override_lock:
                _conf_override_counts[spark, name] -= 1
                if not _conf_override_counts[spark, name]:
                    del _conf_override_counts[spark, name]
                    spark.conf.unset(name)


@contextmanager
def session_override(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring the previous setting on exit."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the Python workers' `PYTHONPATH` in local mode. On a cluster, use `--py-files`."""
    sc = spark.sparkContext
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parents[1])
    if sc.master.startswith("local") and import_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on file sizes. Does not trigger a Spark job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed from lineage."""
    with session_default(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so small jobs use cores that large ones leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
