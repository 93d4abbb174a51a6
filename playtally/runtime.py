"""Utilities for Spark sessions, the shared work directory and concurrent jobs."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache, lru_cache
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Applied to every table write, regardless of how the session was created.
WRITE_SETTINGS = {
    # Spark ignores the REBALANCE hint unless adaptive query execution is enabled.
    "spark.sql.adaptive.enabled": "true",
    # Whole-stage codegen for wide event rows is too large to JIT-compile and runs far slower.
    "spark.sql.codegen.maxFields": "50",
    # Spark's default INT96 timestamps have no statistics for row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **WRITE_SETTINGS,
    # A build or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("playtally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@lru_cache(maxsize=16)
def _get_cached_session(
    context: SparkContext, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a cached session, since executors recompile generated code for each new one."""
    session = SparkSession(context).newSession()
    for key, value in settings - session.conf.getAll.items():
        # Application-wide settings cannot be set at runtime, but already apply to this session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


@contextmanager
def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield the DataFrame in a session that differs only in the given settings.

    Use this for settings that have no per-write option. Other queries are not affected.
    """
    spark = rows.sparkSession
    if all(spark.conf.get(key, None) == value for key, value in settings.items()):
        yield rows
        return
    session = _get_cached_session(
        spark.sparkContext, frozenset((spark.conf.getAll | settings).items())
    )
    view = f"playtally_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan. The no-op filter changes the plan so `rows` stays cached.
    rows.filter("true").createGlobalTempView(view)
    try:
        yield session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session-wide settings.

    Contexts may overlap across threads; the last one to exit restores the original values.
    """
    with _settings_lock:
        for key, value in settings.items():
            if not _setting_ref_counts[spark, key]:
                _original_settings[spark, key] = spark.conf.get(key, None)
                spark.conf.set(key, value)
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _setting_ref_counts[spark, key] -= 1
                if _setting_ref_counts[spark, key]:
                    continue
                del _setting_ref_counts[spark, key]
                if (old_value := _original_settings.pop((spark, key))) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, old_value)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame. Lineage is kept, so lost partitions can be recomputed."""
    # Let Spark coalesce small partitions so that repeated scans do not run near-empty tasks.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without reading any rows."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def setting_in_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as `64m`, in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


@cache
def _local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="playtally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """A new path under `spark.checkpoint.dir`, the folder that all executors share.

    Only a session that runs in one process may do without that setting.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.conf.get("spark.master").partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = _local_temp_folder()
    return f"{shared_dir.rstrip('/')}/playtally/{prefix}-{uuid.uuid4().hex[:12]}"


def snapshot(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared work directory and read it back.

    This truncates the lineage, survives executor loss and, unlike a checkpoint, allows column
    pruning in downstream reads.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, prefix)
    with with_settings(rows, WRITE_SETTINGS) as output_df:
        output_df.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently, in the caller's job group and scheduler pool."""
    if len(items := list(items)) < 2:
        return list(map(job, items))
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
