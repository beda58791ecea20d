"""Coresets, outliers, labelled vectors and point files against the plain program."""

from __future__ import annotations

import random
import statistics

import pytest

from quarry.functions.vectors import representatives_of
from quarry.plans import cluster_reports, coreset
from tests import plain_clustering as plain
from tests.helpers import same_rows

K, ITERATIONS, SEED = 4, 3, 42


def blobs(n, rng):
    return [(float(rng.randint(0, 3) * 40 + rng.randint(0, 9)), float(rng.randint(0, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def vectors():
    return blobs(150, random.Random(1))


def as_points(vectors, weights=None):
    return {i: ((weights or {}).get(i, 1), v) for i, v in enumerate(vectors)}


def lines_table(spark, folder, vectors):
    rows = [(i, "d", f"{x} {y}") for i, (x, y) in enumerate(vectors)]
    spark.createDataFrame(rows, "point_id long, dataset string, line string").write.parquet(f"{folder}/vector_lines.parquet")
    return str(folder)


def test_group_count_is_the_smallest_that_suffices():
    for n in range(1, 400):
        g = coreset.group_count(n, 7)
        assert g * g * 7 >= n > (g - 1) ** 2 * 7


@pytest.mark.parametrize("task_points", [1000, 20])
def test_a_coreset_is_drawn_from_each_group_alone(spark, out_dir, tmp_path, vectors, monkeypatch, task_points):
    monkeypatch.setattr(coreset, "TASK_POINTS", task_points)
    groups = coreset.group_count(len(vectors), K)
    summary = {}
    for g in range(groups):
        own = {i: p for i, p in as_points(vectors).items() if i % groups == g}
        drawn = plain.seeds(own, K, SEED)
        for i, (_, x) in own.items():
            owner = drawn[plain.nearest(x, [own[d][1] for d in drawn])[1]]
            summary[owner] = (summary.get(owner, (0,))[0] + 1, vectors[owner])
    centers, _, _ = plain.cluster(summary, K, ITERATIONS, SEED)
    cost = plain.cost(as_points(vectors), centers)
    found = coreset.cluster_by_coreset(spark, lines_table(spark, tmp_path, vectors), "d", K, ITERATIONS, SEED)
    assert same_rows(found, [(c, j, x, len(summary), cost) for c, v in enumerate(centers) for j, x in enumerate(v)])


def test_a_group_of_equal_points_has_one_representative():
    import pandas as pd

    found = representatives_of(3, 1)(pd.DataFrame({"point_id": [4, 2, 9], "features": [[1.0, 2.0]] * 3}))
    assert len(found) == 1 and found["weight"].tolist() == [3]


def test_outliers_lie_far_from_their_cluster(spark, out_dir, tmp_path, vectors):
    vectors = [*vectors, (60.0, 90.0), (60.0, 90.0)]
    centers, _, _ = plain.cluster(as_points(vectors), K, ITERATIONS, SEED)
    near = [plain.nearest(v, centers) for v in vectors]
    expected = []
    for c in range(len(centers)):
        own = [d for d, i in near if i == c]
        mean, deviation = statistics.fmean(own), statistics.pstdev(own)
        expected += [(i, c, d, (d - mean) / deviation) for i, (d, j) in enumerate(near) if j == c and deviation and (d - mean) / deviation > 2]
    assert expected
    found = cluster_reports.outlier_points(spark, lines_table(spark, tmp_path, vectors), "d", K, ITERATIONS, SEED, threshold=2)
    assert same_rows(found, expected)


def test_embeddings_leave_out_unusable_rows_and_count_labels(spark, out_dir, tmp_path, vectors):
    nan, inf = float("nan"), float("inf")
    rows = [(i, list(v), i % 3 if i % 5 else None) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0, None], [nan, 1.0], [1.0, inf], [1.0, 2.0, 3.0], [1.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    centers, before, after = plain.cluster(as_points(vectors), K, ITERATIONS, SEED)
    expected = []
    for c in range(len(centers)):
        labels = [rows[i][2] for i, v in enumerate(vectors) if plain.nearest(v, centers)[1] == c]
        known = [x for x in labels if x is not None]
        main = min(known, key=lambda x: (-known.count(x), x), default=None)
        expected.append((c, len(labels), main, known.count(main) / len(known) if known else None, before, after))
    assert same_rows(cluster_reports.cluster_embeddings(spark, str(tmp_path), K, ITERATIONS, SEED), expected)
