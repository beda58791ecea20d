"""Helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir, file_versions, run_dir

# Largest side, in rows, that a job broadcasts after counting it.
BROADCAST_MAX_ROWS = 1_000_000

# Bytes of stored files whose rows a task gets where it has to hold them.
TASK_BYTES = 8 << 20


def write_table(spark: SparkSession, df: DataFrame, job: str, name: str, run: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of one run of ``job`` and return the stored copy."""
    path = f"{run or run_dir(spark, job)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a fresh table under the shared checkpoint folder and
    return it read back, cutting its lineage: later jobs that reuse it neither
    recompute it nor depend on executors that may be lost. (A reliable RDD checkpoint
    of an unpersisted plan would compute it twice: once for the action, once to write
    the files.) The table is never removed by this library."""
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/quarry-tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(spark: SparkSession, side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialize a side of a join and mark it for broadcast only when its counted
    size is at most ``max_rows``; otherwise leave the join to a shuffle (with AQE's
    skew handling)."""
    side = materialize(spark, side)
    return F.broadcast(side) if side.count() <= max_rows else side


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of ``one_row``, a global aggregate of exactly one row, to
    every row of ``df``. That row is broadcast to the tasks, so ``df`` is not shuffled
    and no row meets anything but the one aggregate row."""
    return df.crossJoin(F.broadcast(one_row))


def spread_input(spark: SparkSession, df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-spread by ``key`` over as many partitions as the cluster has cores,
    but only when its scan yields fewer: a table stored in one large row group is
    otherwise read, parsed and tokenized by one task. Large inputs, which already
    have many scan partitions, are returned as they are, so their raw rows are never
    shuffled."""
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)


def parts_by_size(spark: SparkSession, df: DataFrame) -> int:
    """How many partitions ``df`` needs for about ``TASK_BYTES`` of the files it reads in each,
    and at least one for each of the cluster's cores."""
    stored = sum(size for _, size, _ in file_versions(spark, df))
    return max(spark.sparkContext.defaultParallelism, -(-stored // TASK_BYTES))


def spread_by_size(spark: SparkSession, df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-spread by ``key`` over ``parts_by_size`` partitions, for jobs that sort or count
    what a task has read: their number grows with the table, not the memory of a task."""
    return df.repartition(parts_by_size(spark, df), key)
