"""Point parsing, the weighted point set, nearest-center operators, seeding and
refinement, checked on small built inputs, against plain numpy, and against DuckDB."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.sampling import draw_key
from quarry.operators import clustering as cl
from quarry.operators import vectors as vec
from quarry.plans import cluster_jobs, seeding
from quarry.sources.progress import ProgressLog
from tests.helpers import normalized, same_rows

LINES = "point_id bigint, dataset string, line string"
POINTS = "point_id bigint, weight bigint, features array<double>"


def points(spark, coords, weights=None):
    weights = weights or [1] * len(coords)
    rows = [(i, int(w), [float(x) for x in (c if isinstance(c, (list, tuple)) else [c])]) for i, (c, w) in enumerate(zip(coords, weights))]
    return spark.createDataFrame(rows, POINTS)


def test_parse_and_validate_lines(spark):
    rows = spark.createDataFrame(
        [
            (1, "a", "2950 1.234e-01 "),
            (2, "a", "2950.0 0.1234"),
            (3, "a", " 1 2"),
            (4, "a", "1  2"),
            (5, "a", "1\t2"),
            (6, "a", "1,2"),
            (7, "a", ""),
            (8, "a", "NaN 1"),
            (9, "a", "1 2 3"),
            (10, "b", "4"),
        ],
        LINES,
    )
    report = {r["dataset"]: r for r in vec.validate_vector_lines(rows).collect()}
    a = report["a"]
    assert (a["n_lines"], a["n_malformed"], a["n_nonfinite"], a["min_dim"], a["max_dim"]) == (9, 5, 1, 2, 3)
    assert a["n_duplicate_vectors"] == 1 and not a["usable"]
    assert report["b"]["usable"]
    bad = sorted((r["point_id"], r["reason"]) for r in vec.bad_vector_lines(rows).collect())
    assert bad == [(3, "malformed"), (4, "malformed"), (5, "malformed"), (6, "malformed"), (7, "malformed"), (8, "nonfinite")]
    good = rows.where(F.col("point_id").isin(1, 2, 9))
    parsed = {r["point_id"]: r["features"] for r in vec.parse_vectors(good).collect()}
    assert parsed == {1: [2950.0, 0.1234], 2: [2950.0, 0.1234], 9: [1.0, 2.0, 3.0]}
    with pytest.raises(Exception, match="malformed vector line"):
        vec.read_vectors(rows, "a").collect()


@pytest.mark.parametrize(
    "lines, weights, message",
    [
        (["1 2", "3"], [], "mixes points"),
        (["1 2", "NaN 2"], [], "NaN or infinite"),
        (["1 2", "1,2"], [], "malformed"),
        (["1 2"], [(0, -1)], "negative weights"),
        ([], [], "no points"),
    ],
)
def test_unusable_point_sets_fail(spark, lines, weights, message):
    rows = spark.createDataFrame([(i, "d", s) for i, s in enumerate(lines)], LINES)
    w = spark.createDataFrame(weights, "point_id bigint, weight bigint")
    checks = vec.point_checks(vec.dataset_points(rows, w, "d")).collect()[0].asDict()
    with pytest.raises(vec.InvalidPointsError, match=message):
        vec.check_points(checks, "d")


def test_weights_default_to_one_and_keep_zero(spark):
    rows = spark.createDataFrame([(0, "d", "1"), (1, "d", "2"), (2, "d", "3")], LINES)
    w = spark.createDataFrame([(1, 0), (2, 5_000_000_000)], "point_id bigint, weight bigint")
    got = {r["point_id"]: r["weight"] for r in vec.dataset_points(rows, w, "d").collect()}
    assert got == {0: 1, 1: 0, 2: 5_000_000_000}


def test_assignment_ties_go_to_the_smallest_cluster(spark):
    got = cl.assign_clusters(spark, points(spark, [5, 0, 10]), [(0, [0.0]), (1, [10.0]), (2, [0.0])]).collect()
    assert sorted(map(tuple, got)) == [(0, 0, 5.0), (1, 0, 0.0), (2, 1, 0.0)]


def test_small_worked_examples(spark):
    cost = cl.kmedian_cost(spark, points(spark, [1, 3], [7, 0]), [(0, [0.0])]).collect()[0]
    assert (cost["n_points"], cost["cost"]) == (2, 2.0)

    centroid = cl.weighted_centroids(spark, points(spark, [[0, 0], [4, 8]], [1, 3]), [(0, [1.0, 1.0])]).collect()
    assert sorted((r["dim"], r["x"], r["total_weight"]) for r in centroid) == [(0, 3.0, 4), (1, 6.0, 4)]

    step = cl.lloyd_step(spark, points(spark, [0, 1, 2]), [(0, [0.0]), (1, [50.0])]).collect()
    assert sorted(map(tuple, step)) == [(0, 0, 1.0, True), (1, 0, 50.0, False)]

    scores = cl.seeding_scores(spark, points(spark, [0, 1, 2, 3], [1, 1, 3, 1]), [(0, [0.0])]).collect()
    assert sorted((r["point_id"], r["mass"], r["probability"]) for r in scores) == [
        (0, 0.0, 0.0), (1, 1.0, 0.1), (2, 6.0, 0.6), (3, 3.0, 0.3)
    ]

    report = cl.cluster_report(spark, points(spark, [0, 1, 9], [2, 3, 4]), [(0, [0.0]), (1, [100.0]), (2, [10.0])]).collect()
    assert sorted(map(tuple, report)) == [(0, 2, 5, 0.5, 1.0), (1, 0, 0, None, None), (2, 1, 4, 1.0, 1.0)]


def test_weighted_draw_frequencies(spark):
    masses = spark.createDataFrame([(0, 0.0), (1, 1.0), (2, 6.0), (3, 3.0)], "point_id bigint, mass double")
    seeds = spark.range(20000).withColumnRenamed("id", "seed")
    keyed = seeds.crossJoin(F.broadcast(masses.where(F.col("mass") > 0))).select(
        "seed", "point_id", draw_key(F.col("seed"), 1, F.col("point_id"), F.col("mass")).alias("key")
    )
    winners = keyed.groupBy("seed").agg(F.min_by("point_id", F.struct("key", "point_id")).alias("point_id"))
    counts = dict(map(tuple, winners.groupBy("point_id").count().collect()))
    assert counts == {1: 1974, 2: 11978, 3: 6048}
    one = cl.sample_weighted(masses, seed=5, round_no=1).collect()
    assert one[0]["point_id"] == winners.where("seed = 5").collect()[0]["point_id"]


def test_sample_uniform_ignores_weights_and_order(spark):
    a = cl.sample_uniform(points(spark, list(range(50)), [0] * 50), 42).collect()
    b = cl.sample_uniform(points(spark, list(range(50))).repartition(7), 42).collect()
    assert a == b


def test_seeding_stops_when_no_mass_is_left(spark):
    seeds = seeding.seed_centers(spark, points(spark, [0, 0, 1, 2]), 4, 42)
    assert len(seeds) == 3
    assert len({tuple(f) for _, _, f in seeds}) == 3 and len({p for _, p, _ in seeds}) == 3


def test_seeding_matches_a_brute_force_draw_and_resumes(spark, out_dir, tmp_path):
    rng = np.random.default_rng(11)
    x = rng.integers(0, 6, size=(60, 3)).astype(float)
    w = rng.integers(0, 4, size=60)
    pts = points(spark, x.tolist(), w.tolist())
    k, seed = 7, 9
    fresh = seeding.seed_centers(spark, pts, k, seed)

    # Brute force: recompute every round's masses with numpy and draw with the same keys.
    chosen = [fresh[0][1]]
    mind = np.linalg.norm(x - x[chosen[0]], axis=1)
    for r in range(1, k):
        mass = w * mind
        if not (mass > 0).any():
            break
        table = spark.createDataFrame([(i, float(m)) for i, m in enumerate(mass)], "point_id bigint, mass double")
        pick = cl.sample_weighted(table, seed, r).collect()[0]["point_id"]
        chosen.append(pick)
        mind = np.minimum(mind, np.linalg.norm(x - x[pick], axis=1))
    assert [p for _, p, _ in fresh] == chosen

    log = ProgressLog(spark, str(tmp_path / "log"))
    part = seeding.seed_centers(spark, pts, 3, seed, log, snapshot_every=2)
    resumed = seeding.seed_centers(spark, pts, k, seed, ProgressLog(spark, str(tmp_path / "log")), snapshot_every=2)
    assert part == fresh[:3] and resumed == fresh


@pytest.mark.parametrize("batch_rounds, candidates", [(8, 32), (8, 1), (3, 2), (20, 4)])
def test_batched_seeding_draws_what_one_pass_per_round_draws(spark, batch_rounds, candidates):
    # Made-up points on a small grid: many duplicates and distance ties, weights 0 to 3
    # (so some points never have mass) and more rounds than distinct points.
    rng = np.random.default_rng(11)
    coords = [[float(rng.integers(0, 4)), float(rng.integers(0, 3))] for _ in range(200)]
    weights = [int(w) for w in rng.integers(0, 4, 200)]
    pts = points(spark, coords, weights)
    plain = seeding.seed_centers(spark, pts, 15, 7, batch_rounds=1)
    batched = seeding.seed_centers(spark, pts, 15, 7, batch_rounds=batch_rounds, candidates_per_round=candidates)
    assert batched == plain
    # After the uniform first draw, only distinct coordinates of positive weight can
    # still have mass.
    first = plain[0][2]
    assert len(plain) == 1 + len({tuple(c) for c, w in zip(coords, weights) if w > 0 and c != first})
    spread = points(spark, rng.normal(0, 5, (300, 3)).tolist(), [int(w) for w in rng.integers(1, 6, 300)])
    assert seeding.seed_centers(spark, spread, 40, 3, batch_rounds=batch_rounds, candidates_per_round=candidates) == (
        seeding.seed_centers(spark, spread, 40, 3, batch_rounds=1)
    )


def test_seeding_trace_matches_numpy(spark):
    rng = np.random.default_rng(21)
    x = rng.normal(0, 3, (120, 3))
    w = rng.integers(0, 4, 120)
    pts = points(spark, x.tolist(), [int(v) for v in w])
    seeds = seeding.seed_centers(spark, pts, 6, 9)
    got = {r["round"]: r for r in cl.seeding_trace(spark, pts, seeds).collect()}
    assert sorted(got) == [r for r, _, _ in seeds]
    assert got[0]["point_id"] == seeds[0][1] and got[0]["probability"] == pytest.approx(1 / 120)
    assert got[0]["total_mass"] is None and got[0]["mean_distance"] is None
    c = np.array([f for _, _, f in seeds])
    for r, pid, _ in seeds[1:]:
        d = np.linalg.norm(x[:, None, :] - c[None, :r, :], axis=2).min(axis=1)
        mass = w * d
        assert got[r]["point_id"] == pid
        assert got[r]["total_mass"] == pytest.approx(mass.sum(), rel=1e-9)
        assert got[r]["probability"] == pytest.approx(mass[pid] / mass.sum(), rel=1e-9)
        assert got[r]["mean_distance"] == pytest.approx(d.mean(), rel=1e-9)


def _numpy_refine(x, w, centers, iterations):
    def sums(c):
        d = np.linalg.norm(x[:, None, :] - c[None, :, :], axis=2)
        near = d.argmin(axis=1)
        cost = d[np.arange(len(x)), near].mean()
        moved = c.copy()
        for j in range(len(c)):
            sel = near == j
            if w[sel].sum() > 0:
                moved[j] = (w[sel, None] * x[sel]).sum(axis=0) / w[sel].sum()
        return cost, moved

    cost, candidate = sums(centers)
    trace, current = [(0, cost, True, cost)], centers
    for i in range(1, iterations + 1):
        c_cost, following = sums(candidate)
        kept = c_cost < cost
        if kept:
            current, cost = candidate, c_cost
        trace.append((i, c_cost, kept, cost))
        if not kept:
            break
        candidate = following
    return current, trace


def test_refinement_matches_numpy(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(m, 1.0, size=(40, 2)) for m in (0, 6, 12)])
    w = rng.integers(0, 5, size=len(x))
    start = np.array([[0.0, 0.0], [1.0, 1.0], [2.0, 0.5]])
    result = seeding.refine(spark, points(spark, x.tolist(), w.tolist()), list(enumerate(start.tolist())), 6)
    centers, trace = _numpy_refine(x, w, start, 6)
    assert np.allclose([c for _, c in result.centers], centers)
    assert [(i, k) for i, _, k, _ in result.trace] == [(i, k) for i, _, k, _ in trace]
    assert np.allclose([c for _, c, _, _ in result.trace], [c for _, c, _, _ in trace])
    log = ProgressLog(spark, str(tmp_path / "log"))
    seeding.refine(spark, points(spark, x.tolist(), w.tolist()), list(enumerate(start.tolist())), 6, log)
    replay = seeding.refine(spark, points(spark, x.tolist(), w.tolist()), list(enumerate(start.tolist())), 6, log)
    assert replay.trace == result.trace


def test_bad_centers_are_rejected(spark):
    with pytest.raises(cl.InvalidCentersError):
        cl.check_centers([(0, [1.0, 2.0]), (1, [1.0])], 2)
    with pytest.raises(cl.InvalidCentersError):
        cl.check_centers([(0, [float("nan"), 2.0])], 2)
    with pytest.raises(cl.InvalidCentersError):
        cl.check_centers([], 2)


@pytest.mark.parametrize(
    "job, sql",
    [
        ("parse_vectors", "PARSE_VECTORS_SQL"),
        ("read_vectors", "READ_VECTORS_SQL"),
        ("bad_vector_lines", "BAD_VECTOR_LINES_SQL"),
        ("weighted_points", "WEIGHTED_POINTS_ROWS_SQL"),
        ("center_distances", "CENTER_DISTANCES_SQL"),
        ("assign_clusters", "ASSIGN_CLUSTERS_SQL"),
        ("kmedian_cost", "KMEDIAN_COST_SQL"),
        ("cluster_report", "CLUSTER_REPORT_SQL"),
        ("weighted_centroids", "WEIGHTED_CENTROIDS_SQL"),
        ("lloyd_step", "LLOYD_STEP_SQL"),
        ("seeding_scores", "SEEDING_SCORES_SQL"),
        ("sample_uniform", "SAMPLE_UNIFORM_SQL"),
        ("sample_weighted", "SAMPLE_WEIGHTED_SQL"),
    ],
)
def test_point_jobs_match_duckdb(spark, out_dir, small_dir, duck, job, sql):
    df = getattr(cluster_jobs, job)(spark, small_dir)
    assert same_rows(df, duck.execute(getattr(cluster_jobs, sql)).fetchall())


def test_center_set_costs_flags_unusable_sets(spark, out_dir, small_dir):
    got = {r["set_id"]: r for r in cluster_jobs.center_set_costs(spark, small_dir).collect()}
    assert got["sensor-ragged"]["status"] in ("bad_points", "bad_centers") and got["sensor-ragged"]["cost"] is None
    ok = [s for s, r in got.items() if r["status"] == "ok"]
    assert ok
    for set_id in ok:
        cost = cluster_jobs.kmedian_cost(spark, small_dir, set_id).collect()[0]["cost"]
        assert got[set_id]["cost"] == pytest.approx(cost, rel=1e-12)
    for set_id in ok:
        expected = cluster_jobs.kmedian_cost(spark, small_dir, set_id).collect()[0]["cost"]
        assert got[set_id]["cost"] == pytest.approx(expected)


def test_cluster_points_lowers_or_keeps_the_cost(spark, out_dir, small_dir):
    rows = cluster_jobs.cluster_points(spark, small_dir, k=5, iterations=3).collect()
    before, after = rows[0]["cost_before"], rows[0]["cost_after"]
    assert after <= before
    assert len({r["cluster_id"] for r in rows}) == 5
    again = cluster_jobs.cluster_points(spark, small_dir, k=5, iterations=3).collect()
    assert normalized(again) == normalized(rows)


def test_cluster_points_assignments_use_the_final_centers(spark, out_dir, small_dir):
    rows = cluster_jobs.cluster_points(spark, small_dir, k=5, iterations=2).collect()
    centers = {}
    for r in rows:
        centers.setdefault(r["cluster_id"], {})[r["dim"]] = r["x"]
    ids = sorted(centers)
    c = np.array([[centers[i][j] for j in sorted(centers[i])] for i in ids])
    pts = {r["point_id"]: r["features"] for r in cluster_jobs.parse_vectors(spark, small_dir).collect()}
    got = {r["point_id"]: (r["cluster_id"], r["distance"]) for r in
           cluster_jobs.cluster_points_assignments(spark, small_dir, k=5, iterations=2).collect()}
    assert got.keys() == pts.keys()
    for pid, f in pts.items():
        d = np.linalg.norm(c - np.array(f), axis=1)
        assert got[pid][0] == ids[int(d.argmin())] and got[pid][1] == pytest.approx(d.min(), rel=1e-9)
    assert np.mean([d for _, d in got.values()]) == pytest.approx(rows[0]["cost_after"], rel=1e-9)
