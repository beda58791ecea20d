"""Customer segments: the clustering program on how recently, how often and for how much
customers order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import nearest_center_of
from quarry.plans.cluster_jobs import seed_and_refine, stage_points
from quarry.plans.common import materialize, with_scalars
from quarry.session import file_versions
from quarry.sources.tables import read_table

MEASURES = ("recency_days", "n_orders", "total_spent")


def customer_activity(orders: DataFrame) -> DataFrame:
    """For each customer of ``orders``: customer_id, recency_days (from their last order to the
    latest of all), n_orders and total_spent. Orders without customer, date or a finite price
    don't count."""
    price = F.col("o_totalprice")
    usable = orders.where(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & (F.abs(price) < float("inf")) & ~F.isnan(price)
    )
    found = usable.groupBy(F.col("o_custkey").alias("customer_id")).agg(
        F.max(F.to_date("o_orderdate")).alias("last"), F.count("*").alias("n_orders"), F.sum(price).alias("total_spent")
    )
    dated = with_scalars(found, usable.agg(F.max(F.to_date("o_orderdate")).alias("latest")))
    return dated.select("customer_id", F.datediff("latest", "last").alias("recency_days"), "n_orders", "total_spent")


def activity_points(activity: DataFrame) -> DataFrame:
    """Customers as points of weight 1, each measure divided by its largest value (left as it is
    if that is 0), next to the measures themselves."""
    largest = activity.agg(*[F.max(m).cast("double").alias(f"max_{m}") for m in MEASURES])
    scaled = [F.col(m) / F.when(F.col(f"max_{m}") == 0, 1.0).otherwise(F.col(f"max_{m}")) for m in MEASURES]
    return with_scalars(activity, largest).select(
        F.col("customer_id").alias("point_id"), F.lit(1).cast("long").alias("weight"), F.array(*scaled).alias("features"),
        F.lit(len(MEASURES)).alias("n_dim"), F.lit(True).alias("well_formed"), F.lit(True).alias("finite"), *MEASURES,
    )


def segment_customers(spark: SparkSession, tables_dir: str, k: int = 8, iterations: int = 3, seed: int = 42) -> DataFrame:
    """The segment of every customer of the ``orders`` table: customer_id, the three measures
    and cluster_id, the nearest of the final centers."""
    orders = read_table(spark, tables_dir, "orders")
    key = (file_versions(spark, orders), k, iterations, seed)
    points, _, log = stage_points(
        spark, "segment_customers", key, "orders", lambda: activity_points(materialize(spark, customer_activity(orders)))
    )
    centers = seed_and_refine(spark, points, k, iterations, seed, log).centers
    segment = nearest_center_of(centers)(F.col("features"))["cluster_id"]
    return points.select(F.col("point_id").alias("customer_id"), *MEASURES, segment.alias("cluster_id"))
