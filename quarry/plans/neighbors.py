"""The nearest neighbours of every point of a dataset, exactly.

Comparing all points with each other grows with the square of their number. Instead:

1. Equal vectors are searched for once, however many points share them.
2. Some vectors are drawn as pivots, and every vector belongs to the cell of its nearest one.
   Neighbouring cells form regions of bounded size.
3. The neighbours within its own region tell how far a vector has to look.
4. It visits only the regions, and there only the cells, that its distances to the pivots can't
   rule out.

A cell can hold any share of the vectors, and any number of vectors can visit a region. So both
sides are dealt to blocks of bounded size, and each pair of blocks is a group of its own.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.neighbors import HOME, NEAR, Cells, cell_of, nearest_at_home, nearest_of_visited, regions_of
from quarry.plans.cluster_jobs import DEFAULT_DATASET, stage_dataset
from quarry.plans.common import materialize

#: Most pivots, their coordinates together, and the coordinates that a block holds on average.
MAX_PIVOTS, PIVOT_COORDINATES, BLOCK_COORDINATES = 4096, 4_000_000, 2_000_000


def distinct_vectors(points: DataFrame, k: int) -> DataFrame:
    """Every vector of ``points`` once: features, ids (the k + 1 smallest ids that have it, in
    order) and point_id (the smallest)."""
    first = Window.partitionBy("features").orderBy("point_id")
    few = points.select("features", "point_id", F.row_number().over(first).alias("n")).where(F.col("n") <= k + 1)
    ids = few.groupBy("features").agg(F.array_sort(F.collect_list("point_id")).alias("ids"))
    return ids.withColumn("point_id", F.col("ids")[0])


def nearest_vectors(spark: SparkSession, vectors: DataFrame, dim: int, k: int) -> DataFrame:
    """The up to ``k`` nearest points of other vectors for each of ``distinct_vectors``: point_id
    and ``NEAR``. Vectors that more than k points share have enough neighbours and get none."""
    size = max(1, BLOCK_COORDINATES // dim)
    n_pivots = max(1, min(MAX_PIVOTS, PIVOT_COORDINATES // dim, math.isqrt(vectors.count())))
    drawn = vectors.orderBy(F.xxhash64("point_id"), "point_id").limit(n_pivots).select("features").collect()
    pivots = np.array([r["features"] for r in drawn], dtype=np.float64).reshape(len(drawn), dim)
    if not len(pivots):
        return spark.createDataFrame([], f"point_id long, {NEAR}")
    placed = materialize(spark, vectors.withColumn("home", cell_of(pivots)(F.col("features"))).select("*", "home.*").drop("home"))
    counts, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect():
        counts[r["cell"]], radii[r["cell"]] = r["n"], r["radius"]

    cells, regions = Cells(pivots, counts, radii), regions_of(pivots, counts, size)
    blocks = lambda held: np.maximum(1, -(-held // size)).astype(np.int32)
    parts = blocks(np.bincount(regions, counts).astype(np.int64))
    of = lambda numbers, at: F.get(F.lit(numbers), F.col(at))
    dealt = lambda n: F.pmod(F.xxhash64("point_id"), n).cast("int")
    parted = placed.drop("away").withColumn("region", of(regions, "cell")).withColumn("part", dealt(of(parts, "region")))
    known = parted.select("point_id", "features", "ids", "cell", "region", "part").groupBy("region", "part")
    known = materialize(spark, known.applyInArrow(nearest_at_home(cells, regions, parts, k), HOME))

    visitors = np.zeros(len(parts), np.int64)
    for r in known.select(F.explode("visits").alias("region")).groupBy("region").count().collect():
        visitors[r["region"]] = r["count"]
    groups = blocks(visitors)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    # Other names than in ``others``: a cogroup of one table with itself mixes up equal columns.
    wanted = [F.col("point_id").alias("query_id"), F.col("features").alias("query"), F.col("cell").alias("home"), "reach"]
    visits = known.select("point_id", *wanted, F.struct("region", "part").alias("own"), F.explode("visits").alias("region"))
    visits = visits.select("*", every(of(parts, "region")).alias("part")).where(F.col("own") != F.struct("region", "part"))
    queries = visits.select("region", "part", dealt(of(groups, "region")).alias("block"), "query_id", "query", "home", "reach")
    others = known.select("region", "part", every(of(groups, "region")).alias("block"), "point_id", "features", "ids", "cell")
    keys = ["region", "part", "block"]
    found = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(nearest_of_visited(cells, k), f"point_id long, {NEAR}")
    return known.select("point_id", "near").unionByName(found).groupBy("point_id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near")
    )


def nearest_neighbors(spark: SparkSession, points: DataFrame, dim: int, k: int) -> DataFrame:
    """For every point of ``points`` (point_id, features of ``dim`` coordinates) the ``k`` nearest
    other points by Euclidean distance, ties to the smaller id: point_id, rank, neighbor_id,
    distance. With k points or fewer, each has all others."""
    vectors = materialize(spark, distinct_vectors(points, k))
    lists = nearest_vectors(spark, vectors, dim, k)
    own = F.transform("ids", lambda i: F.struct(F.lit(0.0).alias("distance"), i.alias("id")))
    # Each list is shared by all points with that vector; one place more than k for the point itself.
    near = F.slice(F.array_sort(F.concat(own, F.coalesce("near", F.array()))), 1, k + 1)
    answers = materialize(spark, vectors.join(lists, "point_id", "left").select("features", near.alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("point_id")), 1, k)
    ranked = points.join(answers, "features").select("point_id", F.posexplode(others).alias("at", "other"))
    return ranked.select("point_id", (F.col("at") + 1).alias("rank"), F.col("other.id").alias("neighbor_id"), "other.distance")


def nearest_points(spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET, k: int = 10) -> DataFrame:
    """The ``k`` points most similar to every point of a dataset (see ``nearest_neighbors``).
    Fails if a point is malformed, not finite or of another length."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    points, dim, _ = stage_dataset(spark, tables_dir, "nearest_points", dataset, False, ())
    return nearest_neighbors(spark, points.select("point_id", "features"), dim, k)
