"""The physical plans the operators are meant to produce: one shuffle for a word
count, no shuffle of points to assign them, only the needed column read from
Parquet, scalars joined by broadcast, and no row-at-a-time Python anywhere."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from quarry.operators import clustering as cl
from quarry.operators import text as txt
from quarry.plans import cluster_jobs
from quarry.plans.common import materialize

POINTS = "point_id bigint, weight bigint, features array<double>"


def plan(df) -> str:
    """The physical plan as ``explain`` prints it, one operator per line."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_word_count_shuffles_once_by_word(spark):
    rows = spark.createDataFrame(
        [(i, "c.txt", i, t, dt.datetime(2026, 1, 1)) for i, t in enumerate(["a b a", "b  c", None, ""])],
        "line_id bigint, corpus string, line_no int, text string, ingested_at timestamp",
    )
    text = plan(txt.word_count(rows))
    exchanges = [line for line in text.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(word" in exchanges[0]
    assert "partial_count" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_assignment_does_not_shuffle_points(spark):
    pts = spark.createDataFrame([(i, 1, [float(i), float(i % 3)]) for i in range(20)], POINTS)
    text = plan(cl.assign_clusters(spark, pts, [(0, [0.0, 0.0]), (1, [10.0, 1.0])]))
    assert "Exchange" not in text
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_center_set_costs_read_the_points_once(spark, small_dir, monkeypatch):
    plans = []

    def stored(session, df):
        plans.append(plan(df))
        return materialize(session, df)

    monkeypatch.setattr(cluster_jobs, "materialize", stored)
    plans.append(plan(cluster_jobs.center_set_costs(spark, small_dir)))
    scans = [line for text in plans for line in text.splitlines() if "FileScan" in line and "vector_lines" in line]
    assert len(scans) == 1


def test_partitioned_word_count_leaves_the_text_where_it_is(spark):
    df = spark.createDataFrame([(i, "a b") for i in range(30)], "line_id bigint, text string")
    shuffles = [line for line in plan(txt.word_count_partitioned(df, 3)).splitlines() if "Exchange" in line]
    assert shuffles and all("word" in line for line in shuffles)


def test_cluster_sums_form_no_row_per_point_and_dimension(spark):
    points = spark.createDataFrame([(i, 2, [float(i), 1.0]) for i in range(100)], POINTS)
    centers = [(0, [0.0, 1.0]), (1, [99.0, 1.0])]
    sums = cl.cluster_sums(spark, points, centers)
    assert "MapInArrow" in plan(sums) and "posexplode(features" not in plan(sums)
    assert [r["n_points"] for r in sums.collect()] == [50] * 4
