"""The work that one task holds doesn't grow with the tables."""

from __future__ import annotations

import numpy as np

from quarry.functions import vectors
from quarry.operators import search
from quarry.plans import common


def test_nearest_centers_need_few_exact_distances(monkeypatch):
    rng = np.random.default_rng(5)
    centers = rng.integers(0, 40, (30, 3)) + 1e9  # far from 0, with ties
    points = rng.integers(0, 40, (2000, 3)) + 1e9
    exact, counted = vectors._distances, []
    monkeypatch.setattr(vectors, "_distances", lambda a, rows, *b: counted.append(len(rows)) or exact(a, rows, *b))
    where, best = vectors._nearest(points, centers)
    every = np.sqrt(vectors._squared_distances(points, centers))
    assert (where == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
    assert 2000 <= sum(counted) < 4000


def test_index_is_sorted_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "TASK_BYTES", 200)
    rows = spark.range(400).selectExpr("id AS line_id", "'a.txt' AS corpus", "concat('b a b w', id) AS text")
    search.write_index(rows, str(tmp_path / "index"))
    words = spark.read.parquet(str(tmp_path / "index/words"))
    assert words.where("word = 'b' AND n = 2 AND n_words = 4").count() == 400
    assert words.selectExpr("_metadata.file_path AS file").distinct().count() > spark.sparkContext.defaultParallelism
