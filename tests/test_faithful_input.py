"""Validity at the very end of a text, distance ties, and tables replaced in place. The
malformed numbers and lines are made up for these tests."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from quarry.functions.numbers import number_tokens, parse_number
from quarry.functions.vectors import nearest_center_of
from quarry.operators.vectors import bad_vector_lines
from quarry.plans import cluster_jobs
from tests.helpers import normalized


def test_a_final_line_break_is_no_part_of_a_number(spark):
    lines = spark.createDataFrame([(0, "5"), (1, "5 "), (2, "5\u0085"), (3, "5 \t\r\n")], "id int, line string")
    values = lines.select("id", F.transform(number_tokens(F.col("line")), parse_number).alias("v")).collect()
    assert {r.id: r.v for r in values} == {0: [5.0], 1: [None], 2: [None], 3: [5.0]}
    points = [(i, "d", line) for i, line in enumerate(["1 2", "1 2  ", "1 2\r", "1 2\n", "1 2 "])]
    bad = bad_vector_lines(spark.createDataFrame(points, "point_id long, dataset string, line string"))
    assert sorted((r.point_id, r.reason) for r in bad.collect()) == [(i, "malformed") for i in (2, 3, 4)]


def test_equal_distances_go_to_the_first_center(spark):
    centers = [(0, [0.6, 0.3, 0.7]), (1, [0.6, 0.7, 0.3])]
    point = spark.createDataFrame([([0.0, 0.0, 0.0],)], "features array<double>")
    nearest = point.select(nearest_center_of(centers)(F.col("features")).alias("n")).first().n
    assert nearest.cluster_id == 0 and nearest.distance == 0.9695359714832658


def test_a_replaced_table_gives_new_clusters(spark, out_dir, tmp_path):
    def costs(shift):
        points = [(i, "grid", f"{i * i + shift * (i % 3)} {i}") for i in range(30)]
        table = spark.createDataFrame(points, "point_id long, dataset string, line string")
        table.coalesce(1).toPandas().to_parquet(tmp_path / "vector_lines.parquet")
        return cluster_jobs.cluster_points(spark, str(tmp_path), "grid", k=3, iterations=2).collect()

    first, second = normalized(costs(0)), normalized(costs(50))
    assert first != second
    assert normalized(costs(0)) == first


def test_scoring_parses_the_lines_once(spark, out_dir, small_dir):
    points, _ = cluster_jobs.load_points(spark, small_dir, "forest")
    assert not any("vector_lines" in name or "point_weights" in name for name in points.inputFiles())


def test_scoring_needs_no_weights(spark, tmp_path):
    points = spark.createDataFrame([(i, "grid", f"{i} 0") for i in range(4)], "point_id long, dataset string, line string")
    centers = [("s", "grid", 0, [0.0, 0.0])]
    points.write.parquet(str(tmp_path / "vector_lines.parquet"))
    spark.createDataFrame(centers, "set_id string, dataset string, cluster_id int, center array<double>").write.parquet(
        str(tmp_path / "center_sets.parquet")
    )
    assert tuple(cluster_jobs.kmedian_cost(spark, str(tmp_path), "s").first()) == (4, 1.5)


LONG_LINE = """
from pyspark.sql import SparkSession
from quarry.operators.vectors import bad_vector_lines, parse_vectors
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
schema = "point_id long, dataset string, line string"
line = " ".join(["1.25"] * 20000)
assert len(parse_vectors(spark.createDataFrame([(1, "d", line)], schema)).first().features) == 20000
bad = [(i, "d", x) for i, x in enumerate([line + " 1,5", line + "  2", " " + line, line])]
assert sorted(r.point_id for r in bad_vector_lines(spark.createDataFrame(bad, schema)).collect()) == [0, 1, 2]
"""


def test_a_fresh_session_parses_lines_of_any_length():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", LONG_LINE], check=True, timeout=300, cwd=root)
