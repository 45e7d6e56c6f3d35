"""Session, checkpoint and partitioning helpers shared by the operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Row count times values per row (numbers or short strings): tens of megabytes as a hash table.
MAX_BROADCAST_VALUES = 4_000_000

# Config key for the minimum row count at which a key or a sort is worth splitting across tasks.
MIN_TASK_ROWS_KEY = "spark.tallyframe.minRowsPerTask"

# Default Spark configuration for sessions started by the jobs.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up this run's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression would triple the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Compile generated code only once, even across the cloned sessions of streaming queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def start_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a job session. The master and resource settings come from ``spark-submit``."""
    settings = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which lies under ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder: executors can't share one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="tallyframe-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory for an output with no explicit location."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_aggregate(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return checkpoint(df.observe(observation, *agg_exprs)), observation.get


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_and_aggregate(df, n_rows=F.count("*"))
    return checkpointed_df, metrics["n_rows"]


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the cluster's default parallelism and the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def get_min_task_rows(spark: SparkSession) -> int:
    """Return the session's value for :data:`MIN_TASK_ROWS_KEY`, defaulting to 100,000."""
    return int(spark.conf.get(MIN_TASK_ROWS_KEY, "100000"))


def session_with_partitions(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Copy a session and set its shuffle partition count without affecting other queries."""
    new_session = spark.newSession()
    overrides = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in (
        overrides | {"spark.sql.shuffle.partitions": n_partitions}
    ).items():
        new_session.conf.set(key, value)
    return new_session


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across the whole cluster before a step that multiplies the row count.

    Adaptive query execution sizes partitions by input bytes, so it would coalesce a few expensive
    rows into one task. An explicit partition count prevents that.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def deterministic_salt(df: DataFrame) -> Column:
    """Return a hash for salting hot keys that differs even for duplicates in different partitions.

    Unlike a random salt, it is stable across task retries.
    """
    return F.xxhash64(F.spark_partition_id(), *df.columns)


def broadcast_if_small(
    df: DataFrame, max_rows: int, values_per_row: int = 4
) -> DataFrame:
    """Add a broadcast hint if a DataFrame of at most ``max_rows`` rows fits the broadcast limit.

    A larger DataFrame is returned unchanged and falls back to a shuffle join.
    """
    return F.broadcast(df) if max_rows * values_per_row <= MAX_BROADCAST_VALUES else df
