"""Properties that must hold for any input: word counts agree with a plain Python
count whatever the bucket or partition count; normalized statistics do not change
when every number is scaled by the same positive factor; a point of weight w moves
centroids exactly as w copies of it do; and seeding that settles several rounds per
pass draws exactly the seeds of one pass per round."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import clustering as cl
from quarry.operators import text as txt
from quarry.plans import seeding

SPARK_SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

CORPUS = "line_id bigint, corpus string, line_no int, text string, ingested_at timestamp"
POINTS = "point_id bigint, weight bigint, features array<double>"

# Characters that stress the word rule: spaces, every line break, a tab, case, an
# accented letter and a character above U+FFFF.
TEXT_ALPHABET = st.sampled_from(["a", "b", "A", " ", " ", "\n", "\r", "\t", ",", "é", "\U0001F600"])


def python_words(text: str | None) -> list[str]:
    """The word rule written plainly: lines split at CR LF, CR or LF; each line splits
    at single spaces, trailing empty pieces dropped; an empty line is one word ""."""
    if text is None:
        return []
    words = []
    for line in re.split(r"\r\n|\r|\n", text):
        if line == "":
            words.append("")
        elif line.rstrip(" "):
            words.extend(line.rstrip(" ").split(" "))
    return words


@SPARK_SETTINGS
@given(
    texts=st.lists(st.one_of(st.none(), st.text(TEXT_ALPHABET, max_size=25)), min_size=1, max_size=12),
    buckets=st.integers(1, 6),
    partitions=st.integers(1, 6),
    seed=st.integers(0, 1000),
)
def test_word_counts_match_python_for_any_buckets_or_partitions(spark, texts, buckets, partitions, seed):
    start = dt.datetime(2026, 1, 1)
    rows = [(i, "c.txt", i + 1, t, start) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, CORPUS)
    expected = sorted(Counter(w for t in texts for w in python_words(t)).items())
    assert sorted(map(tuple, txt.word_count(df).collect())) == expected
    assert sorted(map(tuple, txt.word_count_salted(df, buckets, seed).collect())) == expected
    assert sorted(map(tuple, txt.word_count_partitioned(df, partitions).collect())) == expected
    stats = txt.vocabulary_statistics(txt.word_count(df)).collect()[0]
    assert stats["n_tokens"] == sum(n for _, n in expected)
    assert stats["vocabulary_size"] == len(expected)


@SPARK_SETTINGS
@given(
    coords=st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=15),
    weights=st.lists(st.integers(0, 4), min_size=15, max_size=15),
)
def test_a_weight_acts_as_that_many_copies(spark, coords, weights):
    weights = weights[: len(coords)]
    centers = [(0, [-5.0, 0.0]), (1, [5.0, 3.0]), (2, [0.0, 10.0])]
    weighted = spark.createDataFrame(
        [(i, w, [float(a), float(b)]) for i, ((a, b), w) in enumerate(zip(coords, weights))], POINTS
    )
    copies = [
        (1000 * i + j, 1, [float(a), float(b)]) for i, ((a, b), w) in enumerate(zip(coords, weights)) for j in range(w)
    ]
    replicated = spark.createDataFrame(copies, POINTS)

    def centroids(df):
        return {
            (r["cluster_id"], r["dim"]): (r["total_weight"], r["x"])
            for r in cl.weighted_centroids(spark, df, centers).collect()
        }

    got, expected = centroids(weighted), centroids(replicated)
    assert got.keys() == expected.keys()
    for key, (w, x) in expected.items():
        assert got[key][0] == w and got[key][1] == pytest.approx(x, rel=1e-12, abs=1e-12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    coords=st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=40),
    weights=st.lists(st.integers(0, 3), min_size=40, max_size=40),
    k=st.integers(1, 12),
    seed=st.integers(0, 10_000),
    batch_rounds=st.integers(2, 10),
    candidates=st.integers(1, 8),
)
def test_batched_seeding_equals_one_pass_per_round(spark, coords, weights, k, seed, batch_rounds, candidates):
    rows = [(i, w, [float(a), float(b)]) for i, ((a, b), w) in enumerate(zip(coords, weights))]
    pts = spark.createDataFrame(rows, POINTS)
    plain = seeding.seed_centers(spark, pts, k, seed, batch_rounds=1)
    batched = seeding.seed_centers(spark, pts, k, seed, batch_rounds=batch_rounds, candidates_per_round=candidates)
    assert batched == plain
    drawn = [p for _, p, _ in plain]
    assert len(drawn) == len(set(drawn)) <= k
