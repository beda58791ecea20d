"""Point-file operators: parsing and validating vector lines, the weighted point set,
and center sets.

A vector line is well formed when, after removing trailing spaces, it is one or more
numbers (the literal syntax of ``quarry.functions.numbers``) separated by exactly one
space each: no leading or doubled space, no tab or comma, not empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import is_number
from quarry.functions.vectors import all_finite


class InvalidPointsError(ValueError):
    """The points of a dataset cannot be clustered as they are."""


def vector_rows(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per line: point_id, dataset, the ``carry`` columns, well_formed, features (null
    unless well formed), n_dim, finite (null unless well formed)."""
    tokens = F.split(F.rtrim(F.col("line")), " ", -1)
    # Number by number: one pattern for a whole line overflows the stack on long lines.
    well_formed = F.forall(tokens, is_number)
    features = F.when(well_formed, tokens.cast("array<double>"))
    return (
        lines.select(
            "point_id", "dataset", *carry, well_formed.alias("well_formed"), features.alias("features")
        )
        .withColumn("n_dim", F.size("features"))
        .withColumn("finite", F.when(F.col("well_formed"), all_finite(F.col("features"))))
        .withColumn("n_dim", F.when(F.col("well_formed"), F.col("n_dim")).cast("int"))
    )


def _fail_on_malformed(rows: DataFrame) -> DataFrame:
    message = F.concat(F.lit("malformed vector line of point "), F.col("point_id").cast("string"))
    return rows.where(F.when(F.col("well_formed"), F.lit(True)).otherwise(F.raise_error(message)))


def parse_vectors(lines: DataFrame, dataset: str | None = None) -> DataFrame:
    """point_id, features (coordinates in line order) of one dataset; the job fails on
    any malformed line."""
    if dataset is not None:
        lines = lines.where(F.col("dataset") == F.lit(dataset))
    return _fail_on_malformed(vector_rows(lines)).select("point_id", "features")


def read_vectors(lines: DataFrame, dataset: str | None = None) -> DataFrame:
    """One row per coordinate (point_id, dim, x); the job fails on any malformed line.
    Lines may differ in length."""
    return parse_vectors(lines, dataset).select(
        "point_id", F.posexplode("features").alias("dim", "x")
    ).withColumn("dim", F.col("dim").cast("int"))


def validate_vector_lines(lines: DataFrame) -> DataFrame:
    """Per dataset: n_lines, n_malformed, n_nonfinite, min_dim, max_dim,
    n_duplicate_vectors (well-formed lines whose coordinates repeat those of a line
    with a smaller point_id) and usable."""
    rows = vector_rows(lines)
    per_line = rows.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("well_formed")).alias("n_malformed"),
        F.count_if(F.col("well_formed") & ~F.col("finite")).alias("n_nonfinite"),
        F.min("n_dim").alias("min_dim"),
        F.max("n_dim").alias("max_dim"),
    )
    # Coordinates are shuffled only where their hash repeats. -0.0 equals 0.0.
    hashed = rows.where("well_formed").withColumn("hash", F.xxhash64(F.transform("features", lambda x: x + F.lit(0.0))))
    repeated = hashed.groupBy("dataset", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    duplicates = (
        hashed.join(repeated, ["dataset", "hash"], "left_semi")
        .groupBy("dataset", "features")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("dataset")
        .agg(F.sum(F.col("copies") - F.lit(1)).alias("n_duplicate_vectors"))
    )
    report = per_line.join(duplicates, "dataset", "left")
    return report.select(
        "dataset",
        "n_lines",
        "n_malformed",
        "n_nonfinite",
        "min_dim",
        "max_dim",
        F.coalesce("n_duplicate_vectors", F.lit(0)).cast("long").alias("n_duplicate_vectors"),
        (
            (F.col("n_malformed") == 0)
            & (F.col("n_nonfinite") == 0)
            & F.coalesce(F.col("min_dim") == F.col("max_dim"), F.lit(False))
        ).alias("usable"),
    )


def bad_vector_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: malformed and non-finite lines with dataset, point_id, line
    and reason."""
    rows = vector_rows(lines, carry=("line",))
    reason = F.when(~F.col("well_formed"), F.lit("malformed")).when(~F.col("finite"), F.lit("nonfinite"))
    return rows.select("dataset", "point_id", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def join_weights(points: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach each point's stored weight, 1 when it has none. Both sides grow with the
    data, so this is a shuffle join on point_id."""
    w = weights.select("point_id", F.col("weight").cast("long").alias("stored_weight"))
    return points.join(w, "point_id", "left").withColumn(
        "weight", F.coalesce(F.col("stored_weight"), F.lit(1).cast("long"))
    ).drop("stored_weight")


def point_checks(points: DataFrame) -> DataFrame:
    """One row of the facts that decide whether a weighted point set is usable."""
    return points.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(~F.col("well_formed")).alias("n_malformed"),
        F.count_if(F.col("well_formed") & ~F.col("finite")).alias("n_nonfinite"),
        F.min("n_dim").alias("min_dim"),
        F.max("n_dim").alias("max_dim"),
        F.count_if(F.col("weight") < 0).alias("n_negative_weights"),
        F.min(F.when(~F.col("well_formed") | ~F.col("finite"), F.col("point_id"))).alias("first_bad_point"),
    )


def check_points(checks: dict, dataset: str) -> int:
    """Raise ``InvalidPointsError`` unless the checked point set is usable; return the
    dimension of its points."""
    if checks["n_points"] == 0:
        raise InvalidPointsError(f"dataset {dataset!r} has no points")
    if checks["n_malformed"]:
        raise InvalidPointsError(
            f"dataset {dataset!r} has {checks['n_malformed']} malformed lines (first bad point {checks['first_bad_point']})"
        )
    if checks["n_nonfinite"]:
        raise InvalidPointsError(
            f"dataset {dataset!r} has {checks['n_nonfinite']} points with NaN or infinite coordinates"
        )
    if checks["min_dim"] != checks["max_dim"]:
        raise InvalidPointsError(
            f"dataset {dataset!r} mixes points of {checks['min_dim']} and {checks['max_dim']} coordinates"
        )
    if checks["n_negative_weights"]:
        raise InvalidPointsError(f"dataset {dataset!r} has {checks['n_negative_weights']} negative weights")
    return int(checks["min_dim"])


def dataset_points(lines: DataFrame, weights: DataFrame | None, dataset: str) -> DataFrame:
    """Parsed lines of one dataset with their weights (unit weights when ``weights``
    is None), keeping the validity flags used by ``point_checks``."""
    rows = vector_rows(lines.where(F.col("dataset") == F.lit(dataset)))
    if weights is None:
        return rows.withColumn("weight", F.lit(1).cast("long"))
    return join_weights(rows, weights)


def center_set(centers: DataFrame, set_id: str) -> DataFrame:
    """The centers of one set (copies removed): cluster_id, dataset, center."""
    return (
        centers.where(F.col("set_id") == F.lit(set_id))
        .groupBy("cluster_id")
        .agg(F.first("dataset").alias("dataset"), F.first("center").alias("center"))
        .select(F.col("cluster_id").cast("int"), "dataset", F.col("center").cast("array<double>"))
    )
