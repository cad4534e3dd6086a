"""Spark utilities for session configuration, checkpointing and concurrent job submission."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20

# These settings only improve performance on large runs; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("marketlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="marketlens-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse, in storage that survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def repartition_for_training(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort rows deterministically by their unique key.

    MLlib sampling depends on partitioning and row order, so this makes training reproducible on
    any cluster. Each task adds fixed overhead per pass, so partitions scale with sqrt(row count).
    """
    num_partitions = math.isqrt(rows.count() // 1000) + 1
    return materialize(rows.repartition(num_partitions, key).sortWithinPartitions(key))


def broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it fits the row and byte limits.

    Spark estimates an aggregate's size from its input, so it would shuffle a fact table even when
    the other side is one row per day and channel. DataFrames over the limits use a shuffle join.
    """
    frame = materialize(frame)
    size_expr = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    row_count, total_bytes = (
        frame.coalesce(1).limit(max_rows + 1).agg(F.count("*"), size_expr).first()
    )
    is_small = row_count <= max_rows and (total_bytes or 0) <= MAX_BROADCAST_BYTES
    return F.broadcast(frame) if is_small else frame


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one independent Spark action per item, so their stages can run concurrently.

    Waits for all actions, then returns the results in input order or raises the first error.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently; see `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
