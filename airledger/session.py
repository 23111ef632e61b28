"""Spark session settings, the shared scratch directory, and caching and checkpoint helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airledger.sources.folders import resolve

Materializer = Callable[[DataFrame], DataFrame]

# These are required for correct results, so they override existing session values.
REQUIRED_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# These only affect performance, and apply unless already set on the session.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM never JIT-compiles larger methods, so such stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Also cap Arrow batches by byte size, since rows may contain long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Unlike legacy INT96, this encoding has statistics that allow data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of devices, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These can only be set before a session starts.
STARTUP_SETTINGS = {
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Generated code is compiled once for the application, not once per session or micro-batch.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Deletes a query's shuffle files when it finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder tuned for applications that only run this library. Other sessions work too."""
    return SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Jobs call this automatically."""
    cores = spark.sparkContext.defaultParallelism
    partitions = cores if _is_local_master(spark) else max(200, 3 * cores)
    preferred = PREFERRED_SETTINGS | {"spark.sql.shuffle.partitions": str(partitions)}
    unset = {
        key: value
        for key, value in preferred.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder. On a cluster such a folder
    would vanish with its machine, so there the setting is required.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not _is_local_master(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="airledger-")
        )
    return context.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that stages a long job's intermediate results as temporary Parquet files.

    Unlike checkpoints, Parquet files support column pruning and have accurate size statistics. A
    checkpoint keeps Spark's estimate, which every join multiplies until planning stalls. The files
    go in a new directory that is deleted on exit, so results used afterwards must be materialized.
    """
    scratch_dir = f"{get_shared_folder(spark)}/steps-{uuid.uuid4().hex}"

    def stage_as_parquet(rows: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        with _temporary_default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield stage_as_parquet
    finally:
        file_system, hadoop_path = resolve(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. This leaves no files behind, which suits micro-batches.

    The cache is populated eagerly so that concurrent readers do not each compute the DataFrame.
    """
    rows.persist()
    try:
        rows.select().write.save(format="noop", mode="append")
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
    for future in futures:
        future.result()


@contextmanager
def _temporary_default_setting(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Set a config value for the duration of a block, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
