"""Nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from quarry.operators.vectors import InvalidPointsError
from quarry.plans import neighbors
from tests.helpers import same_rows
from tests.plain_clustering import distance


def brute_force(points, k):
    rows = []
    for i, x in points:
        ranked = sorted((distance(x, y), j) for j, y in points if j != i)[:k]
        rows += [(i, rank, j, d) for rank, (d, j) in enumerate(ranked, 1)]
    return rows


def vectors(n, rng):
    """Clusters of unlike density, ties on a grid, and one vector that a third of the points share.
    Their squares are exact, so sums in any order give the same ties."""
    made = []
    for i in range(n):
        where = rng.choice([(0, 5, 1.0), (90, 2, 0.125), (40, 30, 7.25)])
        free = [where[0] + rng.randint(0, where[1]) * where[2] for _ in range(3)]
        made.append((i * 7 % 1009, [3.0, -0.0, 1.0] if i % 3 == 0 else free))
    return made


@pytest.mark.parametrize(("n", "k", "block"), [(300, 4, 2_000_000), (300, 4, 60), (150, 1, 30), (120, 60, 2_000_000), (5, 9, 3), (1, 2, 3)])
def test_neighbors_are_those_of_all_pairs(spark, monkeypatch, n, k, block):
    monkeypatch.setattr(neighbors, "BLOCK_COORDINATES", block)
    points = vectors(n, random.Random(n + k))
    found = neighbors.nearest_neighbors(spark, spark.createDataFrame(points, "point_id long, features array<double>"), 3, k)
    assert same_rows(found, brute_force(points, k))


def test_a_point_looks_into_few_cells(spark, monkeypatch):
    """On a line of points, the vectors compared don't grow with the square of their number."""
    seen = []
    keep = neighbors.materialize
    monkeypatch.setattr(neighbors, "materialize", lambda s, df: seen.append(keep(s, df)) or seen[-1])
    points = spark.range(2500).selectExpr("id AS point_id", "array(double(id)) AS features")
    assert neighbors.nearest_neighbors(spark, points, 1, 2).count() == 5000
    looked = next(df for df in seen if "visits" in df.columns)
    assert looked.selectExpr("avg(size(visits))").first()[0] < 2


def test_vectors_are_sent_only_to_other_regions(spark, monkeypatch):
    """With several regions on a line, only vectors near a border travel, and none to its own region."""
    monkeypatch.setattr(neighbors, "BLOCK_COORDINATES", 500)
    seen = []
    keep = neighbors.materialize
    monkeypatch.setattr(neighbors, "materialize", lambda s, df: seen.append(keep(s, df)) or seen[-1])
    points = spark.range(2500).selectExpr("id AS point_id", "array(double(id)) AS features")
    assert neighbors.nearest_neighbors(spark, points, 1, 2).count() == 5000
    looked = next(df for df in seen if "visits" in df.columns)
    assert 0 < looked.selectExpr("sum(size(visits))").first()[0] < 100


def test_points_of_a_table(spark, out_dir, tmp_path):
    table = lambda name, rows: spark.createDataFrame(rows, "point_id long, dataset string, line string").write.parquet(
        f"{tmp_path}/{name}/vector_lines.parquet"
    )
    table("good", [(1, "d", "0"), (2, "d", "1"), (3, "d", "2"), (4, "other", "1 1")])
    found = neighbors.nearest_points(spark, f"{tmp_path}/good", "d", 1)
    assert found.dtypes == [("point_id", "bigint"), ("rank", "int"), ("neighbor_id", "bigint"), ("distance", "double")]
    assert same_rows(found, [(1, 1, 2, 1.0), (2, 1, 1, 1.0), (3, 1, 2, 1.0)])
    table("ragged", [(1, "d", "0"), (2, "d", "1 5")])
    with pytest.raises(InvalidPointsError):
        neighbors.nearest_points(spark, f"{tmp_path}/ragged", "d", 1)
    with pytest.raises(ValueError, match="positive"):
        neighbors.nearest_points(spark, f"{tmp_path}/good", "d", 0)
