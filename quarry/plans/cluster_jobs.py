"""Point and clustering jobs over ``vector_lines``, ``point_weights`` and
``center_sets``.

A weighted point set is the parsed lines of one dataset with their stored weights (1
when a point has none). It must be usable: no malformed line, no NaN or infinite
coordinate, all points of one length, no negative weight, not empty. Jobs check this
with one aggregation before any clustering work and fail with ``InvalidPointsError``.
A center set must match the points' length and be finite (``InvalidCentersError``).

Iterative jobs first write the validated points to their progress folder, then run
seeding and refinement from that copy (see ``quarry.plans.seeding``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering as cl
from quarry.functions.numbers import NUMBER_PATTERN
from quarry.functions.vectors import all_finite, nearest_distance_by_set
from quarry.operators import vectors as vec
from quarry.plans.common import materialize, spread_input, write_table
from quarry.plans.seeding import Refinement, refine, refine_all, seed_centers
from quarry.session import file_versions, fingerprint, job_dir, run_dir
from quarry.sources.progress import ProgressLog
from quarry.sources.tables import center_sets, point_weights, vector_lines

DEFAULT_DATASET = "forest"
DEFAULT_SET = "forest-k8"

RESULT_SCHEMA = "cluster_id int, dim int, x double, cost_before double, cost_after double"

# DuckDB statements over views ``vector_lines``, ``point_weights`` and ``center_sets``
# for the default dataset and center set. Distances add squared differences left to
# right, as ``quarry.functions.vectors.squared_distance`` does.
_DIST = "sqrt(list_sum(list_transform(list_zip({a}, {b}), lambda z: (z[1] - z[2]) * (z[1] - z[2]))))"

PARSED_VECTORS_SQL = f"""
SELECT point_id, CAST(string_split(rtrim(line, ' '), ' ') AS DOUBLE[]) AS features
FROM vector_lines WHERE dataset = '{DEFAULT_DATASET}'
"""

WEIGHTED_POINTS_SQL = f"""
SELECT p.point_id, coalesce(w.weight, 1)::BIGINT AS weight, p.features
FROM ({PARSED_VECTORS_SQL}) p LEFT JOIN point_weights w USING (point_id)
"""

SET_CENTERS_SQL = f"""
SELECT DISTINCT cluster_id::INTEGER AS cluster_id, center FROM center_sets WHERE set_id = '{DEFAULT_SET}'
"""

CENTER_DISTANCES_SQL = f"""
SELECT p.point_id, c.cluster_id, {_DIST.format(a="p.features", b="c.center")} AS distance
FROM ({WEIGHTED_POINTS_SQL}) p CROSS JOIN ({SET_CENTERS_SQL}) c
"""

_NEAREST_SQL = f"""
SELECT p.point_id, p.weight, p.features, d.cluster_id, d.distance
FROM ({WEIGHTED_POINTS_SQL}) p JOIN (
    SELECT point_id, cluster_id, distance,
           row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_id) AS rn
    FROM ({CENTER_DISTANCES_SQL})
) d ON d.point_id = p.point_id AND d.rn = 1
"""

PARSE_VECTORS_SQL = f"SELECT point_id, features FROM ({PARSED_VECTORS_SQL})"

_NUMBERS = f"({NUMBER_PATTERN})( ({NUMBER_PATTERN}))*"

# Lines that are not one-space separated numbers are malformed; well-formed lines with
# a NaN or infinite coordinate are non-finite.
BAD_VECTOR_LINES_SQL = f"""
WITH r AS (
    SELECT dataset, point_id, line, regexp_full_match(rtrim(line, ' '), '{_NUMBERS}') AS well_formed
    FROM vector_lines
)
SELECT dataset, point_id, line,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN NOT list_bool_and(list_transform(TRY_CAST(string_split(rtrim(line, ' '), ' ') AS DOUBLE[]),
                                                  lambda x: isfinite(x))) THEN 'nonfinite' END AS reason
FROM r WHERE reason IS NOT NULL
"""

READ_VECTORS_SQL = f"""
SELECT point_id, (unnest(generate_series(0, len(features) - 1)))::INTEGER AS dim, unnest(features) AS x
FROM ({PARSED_VECTORS_SQL})
"""

WEIGHTED_POINTS_ROWS_SQL = f"""
SELECT point_id, weight, (unnest(generate_series(0, len(features) - 1)))::INTEGER AS dim, unnest(features) AS x
FROM ({WEIGHTED_POINTS_SQL})
"""

ASSIGN_CLUSTERS_SQL = f"SELECT point_id, cluster_id, distance FROM ({_NEAREST_SQL})"

KMEDIAN_COST_SQL = f"SELECT count(*)::BIGINT AS n_points, avg(distance) AS cost FROM ({_NEAREST_SQL})"

CLUSTER_REPORT_SQL = f"""
SELECT c.cluster_id, count(n.point_id)::BIGINT AS n_points, coalesce(sum(n.weight), 0)::BIGINT AS total_weight,
       avg(n.distance) AS mean_distance, max(n.distance) AS max_distance
FROM ({SET_CENTERS_SQL}) c LEFT JOIN ({_NEAREST_SQL}) n USING (cluster_id)
GROUP BY c.cluster_id
"""

WEIGHTED_CENTROIDS_SQL = f"""
SELECT cluster_id, count(*)::BIGINT AS n_points, sum(weight)::BIGINT AS total_weight, dim,
       sum(weight * x) / sum(weight) AS x
FROM (SELECT cluster_id, weight, (unnest(generate_series(0, len(features) - 1)))::INTEGER AS dim,
             unnest(features) AS x FROM ({_NEAREST_SQL}))
GROUP BY cluster_id, dim HAVING sum(weight) > 0
"""

LLOYD_STEP_SQL = f"""
WITH cur AS (
    SELECT cluster_id, (unnest(generate_series(0, len(center) - 1)))::INTEGER AS dim, unnest(center) AS x
    FROM ({SET_CENTERS_SQL})
), moved AS ({WEIGHTED_CENTROIDS_SQL})
SELECT cur.cluster_id, cur.dim, coalesce(moved.x, cur.x) AS x, moved.x IS NOT NULL AS moved
FROM cur LEFT JOIN moved USING (cluster_id, dim)
"""

SEEDING_SCORES_SQL = f"""
SELECT point_id, distance, weight * distance AS mass,
       CASE WHEN sum(weight * distance) OVER () > 0 THEN weight * distance / sum(weight * distance) OVER () END
           AS probability
FROM ({_NEAREST_SQL})
"""

# The hash-keyed draw: u from the first 12 hex digits of md5('seed:round:point_id').
_DRAW_KEY = "-ln(((('0x' || substr(md5('{seed}:{round}:' || point_id), 1, 12))::UBIGINT)::DOUBLE + 0.5) / 281474976710656.0)"

SAMPLE_UNIFORM_SQL = f"""
SELECT point_id FROM ({WEIGHTED_POINTS_SQL})
ORDER BY {_DRAW_KEY.format(seed=42, round=0)}, point_id LIMIT 1
"""

SAMPLE_WEIGHTED_SQL = f"""
SELECT point_id FROM ({SEEDING_SCORES_SQL}) WHERE mass > 0
ORDER BY {_DRAW_KEY.format(seed=42, round=1)} / mass, point_id LIMIT 1
"""


def load_points(
    spark: SparkSession, tables_dir: str, dataset: str, weighted: bool = True
) -> tuple[DataFrame, int]:
    """The validated weighted points (point_id, weight, features) of a dataset and
    their dimension. Raises ``InvalidPointsError`` when the set is unusable. The lines are
    parsed and the weights joined once, into a stored table that is then checked and used."""
    weights = point_weights(spark, tables_dir) if weighted else None
    lines = spread_input(spark, vector_lines(spark, tables_dir), "point_id")
    rows = materialize(spark, vec.dataset_points(lines, weights, dataset))
    checks = vec.point_checks(rows).collect()[0].asDict()
    dim = vec.check_points(checks, dataset)
    return rows.select("point_id", "weight", "features"), dim


def load_centers(spark: SparkSession, tables_dir: str, set_id: str) -> tuple[str, list[tuple[int, list[float]]]]:
    """Dataset and centers of a stored center set."""
    table = vec.center_set(center_sets(spark, tables_dir), set_id)
    rows = table.orderBy("cluster_id").collect()
    if not rows:
        raise cl.InvalidCentersError(f"center set {set_id!r} does not exist")
    centers = [(int(r["cluster_id"]), [float(x) for x in r["center"]]) for r in rows]
    return rows[0]["dataset"], centers


def points_and_centers(spark: SparkSession, tables_dir: str, set_id: str, weighted: bool = True):
    """Validated points of a set's dataset and the validated centers of the set."""
    dataset, centers = load_centers(spark, tables_dir, set_id)
    points, dim = load_points(spark, tables_dir, dataset, weighted)
    cl.check_centers(centers, dim, f"center set {set_id!r}")
    return points, centers


def rows_per_dim(centers: Sequence[tuple[int, Sequence[float]]]) -> list[tuple[int, int, float]]:
    return [(int(cid), j, float(x)) for cid, c in centers for j, x in enumerate(c)]


def parse_vectors(spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """point_id, features of one dataset; fails on any malformed line."""
    return vec.parse_vectors(vector_lines(spark, tables_dir), dataset)


def read_vectors(spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """point_id, dim, x of one dataset; fails on any malformed line."""
    return vec.read_vectors(vector_lines(spark, tables_dir), dataset)


def validate_vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dataset line report; malformed and non-finite lines go to a quarantine table."""
    lines = vector_lines(spark, tables_dir)
    run = run_dir(spark, "validate_vector_lines")
    write_table(spark, vec.bad_vector_lines(lines), "validate_vector_lines", "quarantine", run)
    return write_table(spark, vec.validate_vector_lines(lines), "validate_vector_lines", "report", run)


def bad_vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every dataset that clustering cannot use: dataset, point_id, line
    and reason (malformed or nonfinite). It is the quarantine that
    ``validate_vector_lines`` stores, as rows a caller can inspect or repair."""
    return vec.bad_vector_lines(vector_lines(spark, tables_dir))


def weighted_points(spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """point_id, weight, dim, x of the validated weighted point set."""
    points, _ = load_points(spark, tables_dir, dataset)
    return points.select("point_id", "weight", F.posexplode("features").alias("dim", "x")).withColumn(
        "dim", F.col("dim").cast("int")
    )


def center_distances(spark: SparkSession, tables_dir: str, set_id: str = DEFAULT_SET) -> DataFrame:
    """Distance from every point of the set's dataset to every center of the set."""
    points, centers = points_and_centers(spark, tables_dir, set_id, weighted=False)
    return cl.center_distances(spark, points, centers)


def assign_clusters(spark: SparkSession, tables_dir: str, set_id: str = DEFAULT_SET) -> DataFrame:
    """Nearest center of every point (point_id, cluster_id, distance), published as a
    table."""
    points, centers = points_and_centers(spark, tables_dir, set_id, weighted=False)
    return write_table(spark, cl.assign_clusters(spark, points, centers), "assign_clusters", "assignments")


def kmedian_cost(spark: SparkSession, tables_dir: str, set_id: str = DEFAULT_SET) -> DataFrame:
    """n_points and the k-median cost of a stored center set."""
    points, centers = points_and_centers(spark, tables_dir, set_id, weighted=False)
    return cl.kmedian_cost(spark, points, centers)


def weighted_centroids(spark: SparkSession, tables_dir: str, set_id: str = DEFAULT_SET) -> DataFrame:
    """Weighted mean of each center's points."""
    points, centers = points_and_centers(spark, tables_dir, set_id)
    return cl.weighted_centroids(spark, points, centers)


def lloyd_step(spark: SparkSession, tables_dir: str, set_id: str = DEFAULT_SET) -> DataFrame:
    """One refinement step of a stored center set."""
    points, centers = points_and_centers(spark, tables_dir, set_id)
    return cl.lloyd_step(spark, points, centers)


def cluster_report(spark: SparkSession, tables_dir: str, set_id: str = DEFAULT_SET) -> DataFrame:
    """Points, weight and distances attracted by each center of a stored set."""
    points, centers = points_and_centers(spark, tables_dir, set_id)
    return cl.cluster_report(spark, points, centers)


def seeding_scores(spark: SparkSession, tables_dir: str, set_id: str = DEFAULT_SET) -> DataFrame:
    """Seeding mass and probability of every point for a stored center set."""
    points, centers = points_and_centers(spark, tables_dir, set_id)
    return cl.seeding_scores(spark, points, centers)


def sample_uniform(spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET, seed: int = 42) -> DataFrame:
    """The first seed of a dataset, drawn uniformly from the hash keys."""
    points, _ = load_points(spark, tables_dir, dataset)
    return cl.sample_uniform(points, seed)


def sample_weighted(
    spark: SparkSession, tables_dir: str, set_id: str = DEFAULT_SET, seed: int = 42, round_no: int = 1
) -> DataFrame:
    """One point drawn in proportion to its seeding mass for a stored center set."""
    if round_no < 1:
        raise ValueError("round must be a positive integer")
    points, centers = points_and_centers(spark, tables_dir, set_id)
    return cl.sample_weighted(cl.seeding_scores(spark, points, centers), seed, round_no)


def stage_points(spark: SparkSession, job: str, key: tuple, name: str, parsed: Callable[[], DataFrame]):
    """The rows of ``parsed`` (point_id, weight, features and the flags of
    ``vec.vector_rows``) stored once in the progress folder of a job, which ``key`` tells
    from others; then validated with one cheap scan. Returns the stored rows, their
    dimension and the progress log. Seeding and refinement read only the stored copy."""
    log = ProgressLog(spark, job_dir(spark, job, fingerprint(job, *key)))
    staged = log.load("points")
    if staged is None:
        staged = log.record("points", spread_input(spark, parsed(), "point_id"))
    dim = vec.check_points(vec.point_checks(staged).collect()[0].asDict(), name)
    return staged, dim, log


def stage_dataset(spark: SparkSession, tables_dir: str, job: str, dataset: str, weighted: bool, params: tuple):
    """The staged points of a dataset, with their stored weights if ``weighted``."""
    weights = point_weights(spark, tables_dir) if weighted else None
    lines = spread_input(spark, vector_lines(spark, tables_dir), "point_id")
    rows = vec.dataset_points(lines, weights, dataset)
    key = (file_versions(spark, rows), dataset, weighted, params)
    # The weight join's partitions may be coalesced. Counting them on the stored copy
    # doesn't run the join again.
    staged, dim, log = stage_points(spark, job, key, dataset, lambda: materialize(spark, rows) if weighted else rows)
    return staged.select("point_id", "weight", "features"), dim, log


def seed_centers_job(
    spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET, k: int = 50, seed: int = 42
) -> DataFrame:
    """k seeds of a weighted dataset: cluster_id (= draw round), point_id, dim, x."""
    points, _, log = stage_dataset(spark, tables_dir, "seed_centers", dataset, True, (k, seed))
    seeds = seed_centers(spark, points, k, seed, log)
    rows = [(r, pid, j, float(x)) for r, pid, f in seeds for j, x in enumerate(f)]
    return spark.createDataFrame(rows, "cluster_id int, point_id bigint, dim int, x double")


def seeding_trace(
    spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET, k: int = 50, seed: int = 42
) -> DataFrame:
    """How the seeding of ``seed_centers`` progressed, one row per round: round,
    point_id, total_mass before the draw, the drawn point's probability and the
    k-median cost of the seeds drawn before it. Shares ``seed_centers``' progress, so
    after that job it adds one pass over the stored points."""
    points, _, log = stage_dataset(spark, tables_dir, "seed_centers", dataset, True, (k, seed))
    seeds = seed_centers(spark, points, k, seed, log)
    return cl.seeding_trace(spark, points, seeds)


def _given_refinement(spark: SparkSession, tables_dir: str, set_id: str, iterations: int):
    dataset, centers = load_centers(spark, tables_dir, set_id)
    points, dim, log = stage_dataset(spark, tables_dir, "refine_centers", dataset, True, (set_id, centers, iterations))
    cl.check_centers(centers, dim, f"center set {set_id!r}")
    return refine(spark, points, centers, iterations, log)


def refine_centers(spark: SparkSession, tables_dir: str, set_id: str = DEFAULT_SET, iterations: int = 3) -> DataFrame:
    """Final centers (cluster_id, dim, x) after refining a stored set, published as a table."""
    result = _given_refinement(spark, tables_dir, set_id, iterations)
    rows = spark.createDataFrame(rows_per_dim(result.centers), "cluster_id int, dim int, x double")
    return write_table(spark, rows, "refine_centers", "centers")


def refine_trace(spark: SparkSession, tables_dir: str, set_id: str = DEFAULT_SET, iterations: int = 3) -> DataFrame:
    """Cost trace of refining a stored set: iteration, candidate_cost, kept, current_cost."""
    result = _given_refinement(spark, tables_dir, set_id, iterations)
    return spark.createDataFrame(
        result.trace, "iteration int, candidate_cost double, kept boolean, current_cost double"
    )


def seed_and_refine(spark: SparkSession, points: DataFrame, k: int, iterations: int, seed: int, log: ProgressLog) -> Refinement:
    """The clustering program over staged points; resumable from the progress log."""
    seeds = seed_centers(spark, points, k, seed, log)
    return refine(spark, points, [(r, f) for r, _, f in seeds], iterations, log)


def clustering(spark, tables_dir, job, dataset, k, iterations, seed, weighted=False):
    """Staged points of a dataset and the result of the clustering program."""
    points, _, log = stage_dataset(spark, tables_dir, job, dataset, weighted, (k, iterations, seed))
    return points, seed_and_refine(spark, points, k, iterations, seed, log)


def publish_centers(spark: SparkSession, job: str, result: Refinement) -> DataFrame:
    """The final centers by dimension, with both costs, as a table."""
    rows = [(cid, j, x, result.start_cost, result.final_cost) for cid, j, x in rows_per_dim(result.centers)]
    return write_table(spark, spark.createDataFrame(rows, RESULT_SCHEMA), job, "centers")


def _cluster(spark, tables_dir, job, dataset, k, iterations, seed, weighted):
    return publish_centers(spark, job, clustering(spark, tables_dir, job, dataset, k, iterations, seed, weighted)[1])


def cluster_points(
    spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET, k: int = 50, iterations: int = 3, seed: int = 42
) -> DataFrame:
    """The clustering program with unit weights: final centers per dimension with the
    cost of the seeds and of the final centers; resumable."""
    return _cluster(spark, tables_dir, "cluster_points", dataset, k, iterations, seed, False)


def cluster_points_assignments(
    spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET, k: int = 50, iterations: int = 3, seed: int = 42
) -> DataFrame:
    """The clustering itself: the final center of every point after the clustering
    program with unit weights (point_id, cluster_id, distance), published as a table.
    It shares ``cluster_points``' progress, so after that job it only adds one
    assignment pass over the stored points."""
    points, result = clustering(spark, tables_dir, "cluster_points", dataset, k, iterations, seed)
    return write_table(
        spark, cl.assign_clusters(spark, points, result.centers), "cluster_points_assignments", "assignments"
    )


def cluster_points_weighted(
    spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_DATASET, k: int = 50, iterations: int = 3, seed: int = 42
) -> DataFrame:
    """The clustering program with the stored point weights; resumable."""
    return _cluster(spark, tables_dir, "cluster_points_weighted", dataset, k, iterations, seed, True)


def cluster_points_k_sweep(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = DEFAULT_DATASET,
    ks: Sequence[int] = (2, 5, 10, 20, 50),
    iterations: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Cost before and after refinement for several k (unit weights). Seeding is done
    once for the largest k; the seeds of a smaller k are its first draws. All k are refined
    together, with one pass over the points for each iteration."""
    if not ks or any(int(k) < 1 for k in ks):
        raise ValueError("ks must be positive integers")
    ks = sorted({int(k) for k in ks})
    points, _, log = stage_dataset(spark, tables_dir, "cluster_points_k_sweep", dataset, False, (ks, iterations, seed))
    seeds = [(r, f) for r, _, f in seed_centers(spark, points, max(ks), seed, log)]
    results = refine_all(points, [seeds[:k] for k in ks], iterations, log)
    rows = [(k, len(r.centers), r.start_cost, r.final_cost) for k, r in zip(ks, results, strict=True)]
    return spark.createDataFrame(rows, "k int, n_centers int, cost_before double, cost_after double")


# Center sets scored in one pass over the points, and coordinates of all their centers,
# which is what the driver and a task hold at a time.
SETS_PER_PASS = 256
COORDINATES_PER_PASS = 10_000_000


def _passes(sets: Iterator[Row]) -> Iterator[list[Row]]:
    """Center sets in lists that one pass can score; the first list may be empty."""
    chunk, held = [], 0
    for one in sets:
        size = sum(len(center) for _, center in one["centers"])
        if chunk and (len(chunk) == SETS_PER_PASS or held + size > COORDINATES_PER_PASS):
            yield chunk
            chunk, held = [], 0
        chunk.append(one)
        held += size
    yield chunk


def center_set_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored center set on its own dataset: set_id, dataset, k, status
    (ok, bad_points or bad_centers), cost.

    The points are read once for up to ``SETS_PER_PASS`` sets: one Arrow-batched
    function gives every point its distance to the nearest center of each set of its
    own dataset, and one aggregation by dataset yields both the checks that decide the
    status and the mean distance (the k-median cost) of every set. Any number of sets
    can be stored; the driver holds those of one pass."""
    sets = center_sets(spark, tables_dir).dropDuplicates(["set_id", "cluster_id"])
    per_set = sets.groupBy("set_id").agg(
        F.first("dataset").alias("dataset"),
        F.count(F.lit(1)).cast("int").alias("k"),
        F.min(F.size("center")).alias("min_len"),
        F.max(F.size("center")).alias("max_len"),
        F.count_if(~F.coalesce(all_finite(F.col("center")), F.lit(False))).alias("n_bad_centers"),
    )
    consistent = per_set.where((F.col("min_len") == F.col("max_len")) & (F.col("n_bad_centers") == 0)).select("set_id")
    scored = sets.join(consistent, "set_id").groupBy("set_id").agg(
        F.first("dataset").alias("dataset"),
        F.collect_list(F.struct(F.col("cluster_id").cast("int"), F.col("center").cast("array<double>"))).alias("centers"),
    )
    rows = vec.vector_rows(vector_lines(spark, tables_dir))
    checks = {
        "n_malformed": F.count_if(~F.col("well_formed")),
        "n_nonfinite": F.count_if(F.col("well_formed") & ~F.col("finite")),
        "min_dim": F.min("n_dim"),
        "max_dim": F.max("n_dim"),
    }
    per_dataset, costs = None, spark.createDataFrame([], "set_id string, cost double")
    for chunk in _passes(materialize(spark, scored).toLocalIterator()):
        aggs = [check.alias(name) for name, check in checks.items()]
        scored_rows = rows
        if chunk:
            nearest = nearest_distance_by_set([(r["dataset"], r["centers"]) for r in chunk])
            scored_rows = rows.withColumn("d", nearest(F.col("dataset"), F.col("features")))
            aggs += [F.avg(f"d.s{i}").alias(f"s{i}") for i in range(len(chunk))]
        found = materialize(spark, scored_rows.groupBy("dataset").agg(*aggs))
        if per_dataset is None:
            per_dataset = found.select("dataset", *checks)
        if chunk:
            pairs = [F.struct(F.lit(r["set_id"]).alias("set_id"), F.col(f"s{i}").alias("cost")) for i, r in enumerate(chunk)]
            costs = costs.union(found.select(F.inline(F.array(*pairs))).where("cost is not null"))
    classified = per_set.join(per_dataset, "dataset", "left").join(costs, "set_id", "left").withColumn(
        "status",
        F.when(
            F.col("min_dim").isNull() | (F.col("n_malformed") > 0) | (F.col("n_nonfinite") > 0) | (F.col("min_dim") != F.col("max_dim")),
            F.lit("bad_points"),
        )
        .when(
            (F.col("min_len") != F.col("min_dim")) | (F.col("max_len") != F.col("min_dim")) | (F.col("n_bad_centers") > 0),
            F.lit("bad_centers"),
        )
        .otherwise(F.lit("ok")),
    )
    return classified.select(
        "set_id", "dataset", "k", "status", F.when(F.col("status") == "ok", F.col("cost")).alias("cost")
    )
