"""Readers of plain text files: numbers separated by any white space, one document
per line, and one point per line; malformed input fails the job, and a table written
out as text reads back to the same values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import vectors as vec
from quarry.sources.tables import read_number_file, read_text_documents, read_vector_file, vector_lines


def write_text(path, content: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(content)
    return str(path)


def test_number_file_splits_on_any_white_space(spark, tmp_path):
    path = write_text(tmp_path / "n.txt", " 1 2\t3\n\n4e0 \n-0.5d\r\n")
    assert sorted(r["value"] for r in read_number_file(spark, path).collect()) == [-0.5, 1.0, 2.0, 3.0, 4.0]


def test_number_file_with_a_malformed_token_fails(spark, tmp_path):
    path = write_text(tmp_path / "bad.txt", "1 x\n")
    with pytest.raises(Exception, match="malformed number token"):
        read_number_file(spark, path).collect()


def test_documents_are_lines_whatever_the_line_break(spark, tmp_path):
    path = write_text(tmp_path / "d.txt", "a b\r\n\nc\rd")
    docs = read_text_documents(spark, path).collect()
    assert sorted(r["text"] for r in docs) == ["", "a b", "c", "d"]
    assert len({r["doc_id"] for r in docs}) == len(docs)


def test_vector_file_parses_points(spark, tmp_path):
    path = write_text(tmp_path / "v.txt", "0 0\n3 4 \n-1.5 2e1\n")
    lines = read_vector_file(spark, path).withColumn("dataset", F.lit("v"))
    assert sorted(r["features"] for r in vec.parse_vectors(lines).collect()) == [[-1.5, 20.0], [0.0, 0.0], [3.0, 4.0]]


@pytest.mark.parametrize("line", ["1  2", " 1 2", "", "1,2"])
def test_malformed_vector_lines_fail(spark, tmp_path, line):
    path = write_text(tmp_path / "v.txt", f"0 0\n{line}\n")
    lines = read_vector_file(spark, path).withColumn("dataset", F.lit("v"))
    with pytest.raises(Exception, match="malformed vector line"):
        vec.parse_vectors(lines).collect()


def test_vector_table_round_trips_through_a_text_file(spark, tmp_path, small_dir):
    table = vector_lines(spark, small_dir).where(F.col("dataset") == "forest")
    folder = str(tmp_path / "forest")
    table.select(F.col("line").alias("value")).write.text(folder)
    read_back = read_vector_file(spark, folder).withColumn("dataset", F.lit("forest"))
    expected = sorted(tuple(r["features"]) for r in vec.parse_vectors(table).collect())
    assert sorted(tuple(r["features"]) for r in vec.parse_vectors(read_back).collect()) == expected
