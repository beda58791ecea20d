"""Clustering jobs over small tables written by the tests."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.plans import cluster_jobs
from tests.helpers import normalized

LINES = "point_id bigint, dataset string, line string"
SETS = "set_id string, dataset string, cluster_id int, center array<double>"


def write_tables(spark, folder, lines, weights=(), sets=()):
    """Tables folder with one dataset ``d`` of the given (point_id, line) rows."""
    tables = {
        "vector_lines": ([(i, "d", line) for i, line in lines], LINES),
        "point_weights": (list(weights), "point_id bigint, weight bigint"),
        "center_sets": ([(s, "d", c, x) for s, c, x in sets], SETS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def pairs(spark, out_dir, tmp_path):
    """Four points in two pairs, and a set of two centers that both lie in the first."""
    lines = [(i, f"{x}") for i, x in enumerate((0, 1, 10, 11))]
    return write_tables(spark, tmp_path / "t", lines, sets=[("s", 0, [0.0]), ("s", 1, [1.0])])


def test_refinement_moves_centers_to_their_points(spark, pairs):
    centers = cluster_jobs.refine_centers(spark, pairs, "s", 3).collect()
    assert normalized(centers) == [(0, 0, 0.5), (1, 0, 10.5)]


def test_refinement_trace_tells_each_cost(spark, pairs):
    trace = cluster_jobs.refine_trace(spark, pairs, "s", 2).orderBy("iteration").collect()
    assert [r["candidate_cost"] for r in trace if r["iteration"] > 0] == pytest.approx([22 / 12, 0.5])
    assert all(r["kept"] for r in trace if r["iteration"] > 0)
    assert trace[-1]["current_cost"] == pytest.approx(0.5)


def test_k_sweep_equals_single_runs(spark, out_dir, tmp_path):
    rng = np.random.default_rng(5)
    lines = [(i, " ".join(map(str, p))) for i, p in enumerate(rng.normal(size=(60, 3)).round(3))]
    folder = write_tables(spark, tmp_path / "t", lines)
    for row in cluster_jobs.cluster_points_k_sweep(spark, folder, "d", ks=(2, 4), iterations=2).collect():
        one = cluster_jobs.cluster_points(spark, folder, "d", k=row["k"], iterations=2).first()
        assert (row["cost_before"], row["cost_after"]) == pytest.approx((one["cost_before"], one["cost_after"]))


def test_weights_pull_the_center_but_not_the_cost(spark, out_dir, tmp_path):
    x, w = np.array([0.0, 1.0, 2.0, 9.0]), np.array([1, 5, 5, 1])
    folder = write_tables(spark, tmp_path / "t", [(i, f"{v}") for i, v in enumerate(x)], enumerate(w.tolist()))
    seed = cluster_jobs.seed_centers_job(spark, folder, "d", k=1).first()["x"]
    row = cluster_jobs.cluster_points_weighted(spark, folder, "d", k=1, iterations=1).first()
    mean = (w * x).sum() / w.sum()
    costs = {c: np.abs(x - c).mean() for c in (seed, mean)}
    assert row["cost_before"] == pytest.approx(costs[seed])
    assert row["cost_after"] == pytest.approx(min(costs.values()))
    assert row["x"] == pytest.approx(min(costs, key=costs.get))


def test_center_sets_are_scored_in_any_number_of_passes(spark, out_dir, tmp_path, monkeypatch):
    sets = [(f"s{i}", c, [float(i + c)]) for i in range(5) for c in range(2)]
    sets += [("wide", 0, [1.0, 2.0]), ("ragged", 0, [1.0]), ("ragged", 1, [1.0, 2.0]), ("nan", 0, [float("nan")])]
    folder = write_tables(spark, tmp_path / "t", [(i, f"{i}") for i in range(4)], sets=sets)
    once = normalized(cluster_jobs.center_set_costs(spark, folder).collect())
    status = {r[0]: r[3] for r in once}
    assert status == {**{f"s{i}": "ok" for i in range(5)}, "wide": "bad_centers", "ragged": "bad_centers", "nan": "bad_centers"}
    monkeypatch.setattr(cluster_jobs, "SETS_PER_PASS", 2)
    assert normalized(cluster_jobs.center_set_costs(spark, folder).collect()) == once
