"""Helpers for the Spark session, the shared scratch directory and concurrent Spark actions."""

import re
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One place can account for a third of a table, so split skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state holds row IDs for days or longer, so it must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs and micro-batches run the same plans repeatedly, so cache the generated code. With
    # artifact isolation, each streaming query would recompile it for its own class loader.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CHECKPOINT_DIR_LOCK = threading.Lock()

# Spark estimates a join's size as the product of its inputs, and checkpoints inherit the estimate.
# In a loop, its digit count multiplies on every iteration until query planning stalls, so estimates
# that reach this threshold are discarded.
_MAX_SIZE_ESTIMATE = 2**512


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. None of the settings affect job results."""
    builder = SparkSession.builder.appName("freshet")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it ends."""
    return temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def _default_scratch_dir(spark: SparkSession) -> str:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    is_local_mode = re.fullmatch(r"local(\[.*])?", spark.sparkContext.master)
    if urlsplit(warehouse_dir).scheme == "file" and not is_local_mode:
        raise ValueError(
            f"the executors may not share {warehouse_dir}; name a shared folder in spark.checkpoint.dir"
        )
    return f"{warehouse_dir}/_scratch"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A session without that setting uses ``_scratch`` in its warehouse. On a cluster, that is an
    error if the warehouse lies on the driver's own disk.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or _default_scratch_dir(spark))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/freshet-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory so that it survives executor loss."""
    get_scratch_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (
        int(str(checkpointed_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        < _MAX_SIZE_ESTIMATE
    ):
        return checkpointed_df
    jdf = df.sparkSession._jsparkSession.createDataFrame(
        checkpointed_df._jdf.rdd(), checkpointed_df._jdf.schema()
    )
    return DataFrame(jdf, df.sparkSession)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Wait for all steps, then return their results or raise the first error in argument order.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
