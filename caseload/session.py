"""Spark session setup, shared storage directories and library configuration."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.caseload.broadcastBytes"
SLICE_ROWS = "spark.caseload.sliceRows"
RANGE_BYTES = "spark.caseload.rangeBytes"
RESULTS_DIR = "spark.caseload.resultsDir"
LOCAL_HOME_ENV_VAR = "CASELOAD_LOCAL_HOME"
_DEFAULT_SIZE_LIMITS = {
    BROADCAST_BYTES: 32 * 2**20,
    SLICE_ROWS: 20_000,
    RANGE_BYTES: 2**19,
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; if ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("caseload").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the configured or default value of ``BROADCAST_BYTES``, ``SLICE_ROWS`` or ``RANGE_BYTES``."""
    return int(spark.conf.get(name, str(_DEFAULT_SIZE_LIMITS[name])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work on small data."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = f"{_get_base_dir(spark)}/checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path for this run under the checkpoint directory."""
    return _generate_unique_path(get_checkpoint_dir(spark))


def new_results_dir(spark: SparkSession) -> str:
    """Return a unique output path, separate from intermediate results, for a job with no output directory."""
    return _generate_unique_path(
        spark.conf.get(RESULTS_DIR, None) or f"{_get_base_dir(spark)}/results"
    )


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects, for which PySpark has no wrapper."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]


def _get_base_dir(spark: SparkSession) -> str:
    """Return the root for default directories: in the warehouse, unless ``LOCAL_HOME_ENV_VAR`` is set in local mode."""
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    if is_local and LOCAL_HOME_ENV_VAR in os.environ:
        return os.environ[LOCAL_HOME_ENV_VAR]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/caseload-files"


def _generate_unique_path(parent_dir: str) -> str:
    return f"{parent_dir.rstrip('/')}/caseload-{uuid.uuid4().hex}"
