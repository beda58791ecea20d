"""Number-file operators and jobs: the token grammar, per-file profiles, pooled
profiles, projections, and the incremental and streaming profiles."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.numbers import is_number, number_tokens
from quarry.plans import incremental

SCHEMA = "line_id bigint, file_name string, line_no int, line string, ingested_at timestamp"

VALID = ["12", "0.5", "4.968E+01", "+3.2", "-0.0", "NaN", "Infinity", "-Infinity", "1.5d", "2F", ".5", "5.", "0x1p3", "0X1.8P-1"]
INVALID = ["1,5", "n/a", "3.4.5", " 1", "inf", "nan", "1e", "e5", "--1", "0x1", "1.5dd", ""]


def lines(spark, files, start=dt.datetime(2026, 1, 1)):
    """Rows of number files given as {file_name: [line, ...]}."""
    rows, line_id = [], 0
    for name, file_lines in files.items():
        for no, text in enumerate(file_lines, start=1):
            rows.append((line_id, name, no, text, start + dt.timedelta(days=3 * line_id)))
            line_id += 1
    return spark.createDataFrame(rows, SCHEMA)


def test_token_grammar(spark):
    df = spark.createDataFrame([(t,) for t in VALID + INVALID], "token string")
    got = {r["token"]: r["ok"] for r in df.select("token", is_number(F.col("token")).alias("ok")).collect()}
    assert all(got[t] for t in VALID)
    assert not any(got[t] for t in INVALID)


def test_line_splitting(spark):
    df = spark.createDataFrame([(" \t1  2\r",), ("",), ("   ",), (None,), ("3\f4\n5",)], "line string")
    got = [r["t"] for r in df.select(number_tokens(F.col("line")).alias("t")).collect()]
    assert got == [["1", "2"], [], [], None, ["3", "4", "5"]]
