"""Spark session setup, the shared checkpoint directory and helpers for running actions."""

from __future__ import annotations

import atexit
import posixpath
import sys
import tempfile
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_SHARED_DIR_LOCK = threading.Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("threadtone")
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _SHARED_DIR_LOCK:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and posixpath.normpath(urlsplit(configured_dir).path) not in current_dir
        ):
            checkpoint_dir = configured_dir or _local_dir(spark)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def _local_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="threadtone-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given DDL ``schema`` that the optimizer recognises as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))").filter(
        "false"
    )
