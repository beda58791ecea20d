"""Clustering operators on a weighted point set and a small set of centers.

Points are rows ``point_id BIGINT, weight BIGINT, features ARRAY<DOUBLE>`` and stay
distributed; centers are at most k rows, collected to the driver as a list of
``(cluster_id, coordinates)`` and shipped with the task code of an Arrow-batched
distance function, so that assigning a point is a per-row computation (no shuffle
or join of points).

Rules: distances are plain Euclidean distances; the nearest center wins, ties to the
smallest cluster_id; every point is assigned, including points equal to a center.
The k-median cost is the unweighted mean distance to the nearest center, while
centroids and seeding masses use the weights (a weight w acts as w copies).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sampling import draw_key
from quarry.functions.vectors import (
    CENTER_DISTANCES,
    CLUSTER_SUMS,
    DISTANCES_AT_ONCE,
    cluster_sums_of,
    distances_to,
    nearest_center_of,
    running_nearest_distances,
)
from quarry.plans.common import materialize, with_scalars

Centers = Sequence[tuple[int, Sequence[float]]]

class InvalidCentersError(ValueError):
    """A center set does not fit the points it is meant for."""


def collect_centers(centers: DataFrame) -> list[tuple[int, list[float]]]:
    """Bring a center table (cluster_id, center) to the driver, ordered by cluster_id."""
    rows = centers.select("cluster_id", "center").orderBy("cluster_id").collect()
    return [(int(r["cluster_id"]), [float(x) for x in r["center"]]) for r in rows]


def check_centers(centers: Centers, dim: int, name: str = "center set") -> None:
    """Raise ``InvalidCentersError`` on an empty set, a center of another length than
    the points, or a coordinate that is not finite."""
    if not centers:
        raise InvalidCentersError(f"{name} has no centers")
    for cid, c in centers:
        if c is None or len(c) != dim:
            raise InvalidCentersError(f"{name}: center {cid} has {0 if c is None else len(c)} coordinates, points have {dim}")
        if not all(math.isfinite(x) for x in c):
            raise InvalidCentersError(f"{name}: center {cid} has a coordinate that is not finite")


def centers_table(spark: SparkSession, centers: Centers) -> DataFrame:
    """The centers as rows: cluster_id, center."""
    rows = [(int(cid), [float(x) for x in c]) for cid, c in centers]
    return spark.createDataFrame(rows, "cluster_id int, center array<double>")


def assign(spark: SparkSession, points: DataFrame, centers: Centers) -> DataFrame:
    """Points with their nearest center: point_id, weight, features, cluster_id,
    distance. The k centers travel with the task code; points are not shuffled."""
    return (
        points.withColumn("nearest", nearest_center_of(centers)(F.col("features")))
        .select(
            "point_id",
            "weight",
            "features",
            F.col("nearest.cluster_id").alias("cluster_id"),
            F.col("nearest.distance").alias("distance"),
        )
    )


def center_distances(spark: SparkSession, points: DataFrame, centers: Centers) -> DataFrame:
    """Distance from every point to every center: point_id, cluster_id, distance.
    The k centers travel with the task code, so the n x k rows are produced where the
    points are, without a join."""
    return points.select("point_id", "features").mapInArrow(distances_to(centers), CENTER_DISTANCES)


def assign_clusters(spark: SparkSession, points: DataFrame, centers: Centers) -> DataFrame:
    """Nearest center of every point: point_id, cluster_id, distance."""
    return assign(spark, points, centers).select("point_id", "cluster_id", "distance")


def kmedian_cost(spark: SparkSession, points: DataFrame, centers: Centers) -> DataFrame:
    """One row: n_points, cost = mean distance to the nearest center (unweighted)."""
    return assign(spark, points, centers).agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("distance").alias("cost")
    )


def cluster_sums_by_set(points: DataFrame, sets: dict[int, Centers]) -> DataFrame:
    """One aggregation giving everything a refinement step of each center set needs, per
    cluster and dimension: set, cluster_id, dim, n_points, total_weight, sum_distance,
    max_distance, sum_wx (sum of weight times coordinate). Each task adds up its own points,
    batch by batch, so only k x d rows per task are formed and shuffled."""
    per_task = points.select("weight", "features").mapInArrow(cluster_sums_of(sets), CLUSTER_SUMS)
    totals = ["n_points", "total_weight", "sum_distance", "max_distance"]
    rows = per_task.select("set", "cluster_id", *totals, F.posexplode("sum_wx").alias("dim", "sum_wx"))
    return rows.groupBy("set", "cluster_id", "dim").agg(
        F.sum("n_points").alias("n_points"),
        F.sum("total_weight").alias("total_weight"),
        F.sum("sum_distance").alias("sum_distance"),
        F.max("max_distance").alias("max_distance"),
        F.sum("sum_wx").alias("sum_wx"),
    )


def cluster_sums(spark: SparkSession, points: DataFrame, centers: Centers) -> DataFrame:
    """The sums of ``cluster_sums_by_set`` for one center set."""
    return cluster_sums_by_set(points, {0: centers}).drop("set")


def weighted_centroids(spark: SparkSession, points: DataFrame, centers: Centers) -> DataFrame:
    """Weighted mean of the points nearest to each center, for clusters of total
    weight > 0: cluster_id, n_points, total_weight, dim, x."""
    sums = cluster_sums(spark, points, centers).where(F.col("total_weight") > 0)
    return sums.select(
        "cluster_id",
        "n_points",
        "total_weight",
        "dim",
        (F.col("sum_wx") / F.col("total_weight").cast("double")).alias("x"),
    )


def step_from_sums(sums: list, centers: Centers) -> tuple[list[tuple[int, list[float]]], list[bool], float, int]:
    """From collected ``cluster_sums`` rows of the current centers, return the moved
    centers, which of them moved, the current cost and the number of points. A center
    whose cluster has no points or only weight-0 points keeps its coordinates."""
    by_cluster: dict[int, dict[int, float]] = {}
    weight: dict[int, int] = {}
    dist_sum = 0.0
    n_points = 0
    for r in sums:
        cid, dim = int(r["cluster_id"]), int(r["dim"])
        by_cluster.setdefault(cid, {})[dim] = float(r["sum_wx"])
        weight[cid] = int(r["total_weight"])
        if dim == 0:
            dist_sum += float(r["sum_distance"])
            n_points += int(r["n_points"])
    moved_centers, moved = [], []
    for cid, c in centers:
        w = weight.get(cid, 0)
        if w > 0:
            coords = by_cluster[cid]
            moved_centers.append((cid, [coords[j] / float(w) for j in range(len(c))]))
            moved.append(True)
        else:
            moved_centers.append((cid, list(c)))
            moved.append(False)
    cost = dist_sum / n_points if n_points else float("nan")
    return moved_centers, moved, cost, n_points


def lloyd_step(spark: SparkSession, points: DataFrame, centers: Centers) -> DataFrame:
    """One refinement step as rows: cluster_id, dim, x, moved. Every center of the set
    is present; one without weight keeps its coordinates."""
    sums = cluster_sums(spark, points, centers).where(F.col("total_weight") > 0)
    moved = sums.select("cluster_id", "dim", (F.col("sum_wx") / F.col("total_weight").cast("double")).alias("new_x"))
    current = centers_table(spark, centers).select("cluster_id", F.posexplode("center").alias("dim", "x"))
    current = current.withColumn("dim", F.col("dim").cast("int"))
    joined = current.join(F.broadcast(moved), ["cluster_id", "dim"], "left")
    return joined.select(
        "cluster_id",
        "dim",
        F.coalesce("new_x", "x").alias("x"),
        F.col("new_x").isNotNull().alias("moved"),
    )


def cluster_report(spark: SparkSession, points: DataFrame, centers: Centers) -> DataFrame:
    """Per center, including centers that attract nothing: cluster_id, n_points,
    total_weight, mean_distance, max_distance."""
    per_cluster = assign(spark, points, centers).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("weight").alias("total_weight"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )
    ids = centers_table(spark, centers).select("cluster_id")
    joined = ids.join(F.broadcast(per_cluster), "cluster_id", "left")
    return joined.select(
        "cluster_id",
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.coalesce("total_weight", F.lit(0)).cast("long").alias("total_weight"),
        "mean_distance",
        "max_distance",
    )


def seeding_scores(spark: SparkSession, points: DataFrame, centers: Centers) -> DataFrame:
    """Per point: point_id, distance to the nearest center, mass = weight x distance
    and probability = mass / total mass (null when the total is 0). The scores are
    stored once in the checkpoint folder, so the distances are computed once for both
    the rows and their total."""
    scored = materialize(
        spark,
        assign(spark, points, centers).select(
            "point_id", "distance", (F.col("weight").cast("double") * F.col("distance")).alias("mass")
        ),
    )
    total = scored.agg(F.sum("mass").alias("total_mass"))
    return with_scalars(scored, total).select(
        "point_id", "distance", "mass", F.try_divide(F.col("mass"), F.col("total_mass")).alias("probability")
    )


def sample_uniform(points: DataFrame, seed: int) -> DataFrame:
    """The first seed: the point with the smallest hash key of ``seed:0:point_id``,
    ties to the smaller point_id, whatever the weights. Plans as a top-1 per task."""
    return points.select("point_id", draw_key(seed, 0, F.col("point_id")).alias("key")).orderBy(
        "key", "point_id"
    ).limit(1).select("point_id")


def sample_weighted(scored: DataFrame, seed: int, round_no: int, mass_col: str = "mass") -> DataFrame:
    """One point drawn with probability mass / total mass among points with mass > 0;
    no row when none has mass."""
    return (
        scored.where(F.col(mass_col) > 0)
        .select("point_id", draw_key(seed, round_no, F.col("point_id"), F.col(mass_col)).alias("key"))
        .orderBy("key", "point_id")
        .limit(1)
        .select("point_id")
    )


def seeding_trace(spark: SparkSession, points: DataFrame, seeds: Sequence[tuple[int, int, Sequence[float]]]) -> DataFrame:
    """How seeding progressed, one row per drawn seed: round, point_id, total_mass
    (sum of weight x distance to the nearest seed drawn before this round; null for
    round 0), probability of the drawn point (its share of that mass; 1 / n for the
    uniform round 0) and mean_distance (unweighted mean distance to the nearest
    earlier seed, i.e. the k-median cost of the seeds before this round).

    One pass: every Arrow batch of points is reduced to one row per round, and those
    rows are summed per round, so no point-by-round rows are ever formed."""
    ordered = sorted((int(r), int(pid), [float(x) for x in f]) for r, pid, f in seeds)
    rounds = [r for r, _, _ in ordered]
    drawn_ids = [pid for _, pid, _ in ordered]
    running = running_nearest_distances([f for _, _, f in ordered])
    k = len(ordered)

    at_once = max(1, DISTANCES_AT_ONCE // k)

    def per_batch(batches):
        for pdf in (whole[i : i + at_once] for whole in batches for i in range(0, len(whole), at_once)):
            dist = running(pdf["features"])  # n x k: column j = distance to seeds 0..j
            weights = pdf["weight"].to_numpy(dtype=np.float64)
            ids = pdf["point_id"].to_numpy()
            before = dist[:, :-1]  # round j + 1 sees seeds 0..j
            mass = weights[:, None] * before
            drawn = np.array([mass[ids == drawn_ids[j + 1], j].sum() for j in range(k - 1)])
            yield pd.DataFrame(
                {
                    "pos": np.arange(1, k, dtype=np.int32),
                    "total_mass": mass.sum(axis=0),
                    "drawn_mass": drawn,
                    "sum_distance": before.sum(axis=0),
                    "n_points": np.full(k - 1, len(pdf), dtype=np.int64),
                }
            )

    n_points = points.count()
    first = spark.createDataFrame(
        [(rounds[0], drawn_ids[0], None, 1.0 / n_points if n_points else None, None)],
        "round int, point_id bigint, total_mass double, probability double, mean_distance double",
    )
    if k == 1:
        return first
    schema = "pos int, total_mass double, drawn_mass double, sum_distance double, n_points bigint"
    sums = points.select("point_id", "weight", "features").mapInPandas(per_batch, schema).groupBy("pos").agg(
        F.sum("total_mass").alias("total_mass"),
        F.sum("drawn_mass").alias("drawn_mass"),
        F.sum("sum_distance").alias("sum_distance"),
        F.sum("n_points").alias("n_points"),
    )
    order = spark.createDataFrame(
        [(j, rounds[j], drawn_ids[j]) for j in range(1, k)], "pos int, round int, point_id bigint"
    )
    later = order.join(F.broadcast(sums), "pos").select(
        "round",
        "point_id",
        "total_mass",
        F.try_divide(F.col("drawn_mass"), F.col("total_mass")).alias("probability"),
        (F.col("sum_distance") / F.col("n_points")).alias("mean_distance"),
    )
    return first.unionByName(later)

