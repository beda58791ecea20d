"""What clusters tell about their points: outliers, and agreement with given labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import all_finite, nearest_center_of
from quarry.operators import clustering as cl
from quarry.plans.cluster_jobs import DEFAULT_DATASET, clustering, publish_centers, seed_and_refine, stage_points
from quarry.plans.common import with_scalars
from quarry.session import file_versions
from quarry.sources.tables import read_table


def far_points(assigned: DataFrame, threshold: float) -> DataFrame:
    """Of points with their cluster and distance (point_id, cluster_id, distance), those more
    than ``threshold`` standard deviations beyond their cluster's mean distance, with that
    score. Clusters without spread have none."""
    spread = assigned.groupBy("cluster_id").agg(F.avg("distance").alias("mean"), F.stddev_pop("distance").alias("deviation"))
    scored = assigned.join(F.broadcast(spread.where("deviation > 0")), "cluster_id")
    scored = scored.withColumn("score", (F.col("distance") - F.col("mean")) / F.col("deviation"))
    return scored.where(F.col("score") > threshold).select("point_id", "cluster_id", "distance", "score")


def outlier_points(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DEFAULT_DATASET,
    k: int = 50,
    iterations: int = 3,
    seed: int = 42,
    threshold: float = 3,
) -> DataFrame:
    """Points that lie unusually far from the center of their cluster: point_id, cluster_id,
    distance, score. It shares the progress of ``cluster_points``."""
    points, result = clustering(spark, tables_dir, "cluster_points", dataset, k, iterations, seed)
    return far_points(cl.assign_clusters(spark, points, result.centers), threshold)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows of a table of vectors as points of weight 1 with their label. Left out are null and
    empty vectors, those with a null, NaN or infinite coordinate, and then those that don't have
    the most common length (the longer of two equally common ones)."""
    vectors = rows.select(
        F.col(id_col).alias("point_id"), F.lit(1).cast("long").alias("weight"),
        F.col(vector_col).cast("array<double>").alias("features"), F.col(label_col).alias("label"),
    ).withColumn("n_dim", F.size("features"))
    complete = F.forall("features", lambda x: x.isNotNull()) & all_finite(F.col("features"))
    vectors = vectors.where((F.col("n_dim") > 0) & complete)
    common = vectors.groupBy("n_dim").agg(F.count("*").alias("n")).agg(F.max(F.struct("n", "n_dim"))["n_dim"].alias("common"))
    kept = with_scalars(vectors, common).where("n_dim = common").drop("common")
    return kept.withColumns({"well_formed": F.lit(True), "finite": F.lit(True)})


def label_agreement(assigned: DataFrame) -> DataFrame:
    """For each cluster of labelled points (cluster_id, label): n_points, main_label (the most
    frequent label, the smallest of equally frequent ones) and label_share (its share of the
    labelled points)."""
    counts = assigned.groupBy("cluster_id", "label").agg(F.count("*").alias("n"))
    labelled = F.when(F.col("label").isNotNull(), F.col("n"))
    main = F.min(F.when(F.col("label").isNotNull(), F.struct((-F.col("n")).alias("order"), "label")))
    found = counts.groupBy("cluster_id").agg(F.sum("n").alias("n_points"), F.sum(labelled).alias("labelled"), main.alias("main"))
    share = -F.col("main.order") / F.col("labelled")
    return found.select("cluster_id", "n_points", F.col("main.label").alias("main_label"), share.alias("label_share"))


def cluster_embeddings(
    spark: SparkSession, tables_dir: str, k: int = 50, iterations: int = 3, seed: int = 42
) -> DataFrame:
    """The clustering program over the ``embeddings`` table, and how well its clusters agree
    with the labels: cluster_id, n_points, main_label, label_share, cost_before, cost_after.
    The centers are published as a table."""
    rows, job = read_table(spark, tables_dir, "embeddings"), "cluster_embeddings"
    key = (file_versions(spark, rows), k, iterations, seed)
    points, _, log = stage_points(spark, job, key, "embeddings", lambda: usable_vectors(rows, "vec_id", "embedding", "label"))
    result = seed_and_refine(spark, points, k, iterations, seed, log)
    publish_centers(spark, job, result)
    assigned = points.select(nearest_center_of(result.centers)(F.col("features"))["cluster_id"].alias("cluster_id"), "label")
    costs = [(cid, result.start_cost, result.final_cost) for cid, _ in result.centers]
    ids = spark.createDataFrame(costs, "cluster_id int, cost_before double, cost_after double")
    return ids.join(label_agreement(assigned), "cluster_id", "left").select(
        "cluster_id", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"), "main_label", "label_share",
        "cost_before", "cost_after",
    )
