"""Clustering of datasets that are too large for one pass per seed.

Points are dealt to groups by their id. Each group is seeded by itself, all groups at once,
and every drawn point stands for the points nearest to it. These weighted representatives
are then clustered instead of the points, whose number only matters for the two passes that
draw the representatives and score the final centers.

For n points there are about sqrt(n / k) groups of sqrt(n k) points: 2.2 million at 10^11
points and k = 50, which one task can hold. Ids may be spread unevenly, so a larger group is
seeded across the cluster instead, with the same draws.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import REPRESENTATIVES, representatives_of
from quarry.operators import clustering as cl
from quarry.plans.cluster_jobs import DEFAULT_DATASET, stage_dataset, rows_per_dim, seed_and_refine
from quarry.plans.common import with_scalars, write_table
from quarry.plans.seeding import seed_centers

#: Points and coordinates of the largest group that one task seeds.
TASK_POINTS, TASK_COORDINATES = 5_000_000, 150_000_000


def group_count(n_points: int, k: int) -> int:
    """The smallest g with g * g * k >= n_points."""
    groups = math.isqrt(max(0, n_points - 1) // k)
    return groups + 1 if groups * groups * k < n_points else groups


def summarize(
    spark: SparkSession, points: DataFrame, k: int, seed: int, groups: int, task_points: int = TASK_POINTS
) -> DataFrame:
    """Up to ``k`` representatives of each group of ``points`` (point_id, features): point_id,
    weight, features. The weights add up to the number of points."""
    grouped = points.select(F.pmod("point_id", F.lit(groups)).alias("group"), "point_id", "features")
    sizes = grouped.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > task_points)
    large = [r["group"] for r in sizes.collect()]  # at most n / task_points
    small = grouped.where(~F.col("group").isin(large)) if large else grouped
    summary = small.groupBy("group").applyInPandas(representatives_of(k, seed), REPRESENTATIVES)
    for group in large:
        own = grouped.where(F.col("group") == group).select("point_id", F.lit(1).cast("long").alias("weight"), "features")
        seeds = seed_centers(spark, own, k, seed)
        weights = cl.assign(spark, own, [(r, f) for r, _, f in seeds]).groupBy("cluster_id").agg(F.count("*").alias("weight"))
        drawn = spark.createDataFrame(seeds, "cluster_id int, point_id long, features array<double>")
        summary = summary.union(drawn.join(weights, "cluster_id").select("point_id", "weight", "features"))
    return summary


def cluster_by_coreset(
    spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET, k: int = 50, iterations: int = 3, seed: int = 42
) -> DataFrame:
    """Centers found on a weighted summary of a dataset and scored on all its points:
    cluster_id, dim, x, n_summary (representatives) and cost (mean distance from all points
    to the nearest center). The summary (point_id, weight) is published as a table; a restarted
    job goes on from the last finished step."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    job = "cluster_by_coreset"
    points, dim, log = stage_dataset(spark, tables_dir, job, dataset, False, (k, iterations, seed))
    summary = log.load("summary")
    if summary is None:
        at_once = max(1, min(TASK_POINTS, TASK_COORDINATES // dim))
        summary = log.record("summary", summarize(spark, points, k, seed, group_count(points.count(), k), at_once))
    write_table(spark, summary.select("point_id", "weight"), job, "summary")
    centers = seed_and_refine(spark, summary, k, iterations, seed, log).centers
    rows = spark.createDataFrame(rows_per_dim(centers), "cluster_id int, dim int, x double")
    totals = with_scalars(summary.agg(F.count("*").alias("n_summary")), cl.kmedian_cost(spark, points, centers).select("cost"))
    return write_table(spark, with_scalars(rows, totals), job, "centers")
