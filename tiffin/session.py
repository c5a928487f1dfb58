"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tiffin.errors import JobsFailedError

# Settings the library depends on: allow duplicate JSON keys (the last value is used), split skewed
# joins even at the cost of an extra shuffle, and let AQE coalesce partitions of small cached batches.
REQUIRED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Performance tuning for runs with many short jobs and for compressed JSON that is slow to parse.
# None of these settings affects results.
PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for warehouse jobs. If ``master`` is omitted, spark-submit supplies it."""
    options = {**PREFERRED_SETTINGS, **REQUIRED_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("tiffin").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply the library's required settings to an externally created session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def submit[T](
    pool: Executor, spark: SparkSession, job: Callable[..., T], *args: object
) -> Future[T]:
    """Submit a job to a thread that inherits its own copy of the caller's Spark local properties."""
    return pool.submit(inheritable_thread_target(spark)(job), *args)


def run_concurrently[T](
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent jobs concurrently and return their results by name.

    A failing job does not cancel the others. After all jobs finish, any failures are raised together
    as a ``JobsFailedError``.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {name: submit(pool, spark, job) for name, job in jobs.items()}
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise JobsFailedError(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}
