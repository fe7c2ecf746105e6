"""Helpers for creating Spark sessions, overriding settings per job, and running independent jobs concurrently."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 8

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build the session used by the CLI and tests. Every job also accepts a caller-provided session.

    Concurrent file writers let routing write both destinations without sorting first. A load generates more
    classes than Spark's default codegen cache holds, so a larger cache avoids recompiling them on the next load.
    """
    builder = (
        SparkSession.builder.appName("chartlake")
        .config("spark.sql.session.timeZone", "UTC")
        .config(MAX_FILE_WRITERS_SETTING, "4")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and override settings without affecting the original session or its other jobs."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def bind_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    """Return the DataFrame bound to another session of the same Spark application."""
    if target_session is df.sparkSession:
        return df
    view_name = f"chartlake_{uuid.uuid4().hex}"
    # Dropping a view also uncaches any table with the same plan, so add a no-op filter to make the plan unique.
    df.where(F.lit(view_name).isNotNull()).createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{target_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        target_session.catalog.dropGlobalTempView(view_name)


def with_concurrent_writers(df: DataFrame, n_folders: int) -> DataFrame:
    """Return the DataFrame in a session that allows one open file writer for each of `n_folders` partition folders.

    By default Spark opens one file per task, so it first sorts all of the task's rows by partition in
    memory. It falls back to sorting once the writer limit is reached, so the limit must exceed `n_folders`.
    """
    spark = df.sparkSession
    if int(spark.conf.get(MAX_FILE_WRITERS_SETTING)) > n_folders:
        return df
    return bind_to_session(
        df, clone_session(spark, {MAX_FILE_WRITERS_SETTING: str(n_folders + 1)})
    )


def get_listing_session(spark: SparkSession, n_folders: int) -> SparkSession:
    """Return a session tuned for listing `n_folders` folders. By default Spark launches one task per folder."""
    if n_folders <= int(spark.conf.get(f"{_PARTITION_DISCOVERY_PREFIX}.threshold")):
        return spark
    return clone_session(
        spark,
        {
            f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": str(
                spark.sparkContext.defaultParallelism
            )
        },
    )


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to the items concurrently, so that a job on a small table does not leave the cluster idle.

    Results are returned in input order. An exception is raised only after all other calls have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def parallel_map_chunked(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `parallel_map` in chunks, for many short calls that each cost less than dispatching to a thread."""
    items = list(items)
    chunk_size = max(1, ceil(len(items) / MAX_PARALLEL_JOBS))
    chunks = [
        items[start : start + chunk_size] for start in range(0, len(items), chunk_size)
    ]
    return [
        result
        for results in parallel_map(spark, lambda chunk: list(map(func, chunk)), chunks)
        for result in results
    ]


def together(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using `parallel_map`."""
    return parallel_map(spark, lambda step: step(), steps)
