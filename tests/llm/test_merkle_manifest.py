"""Manifest hashes and single-row checks against a plain recursion."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.merkle_manifest import check_rows
from tests.llm.odd_rows import SCHEMA, odd_documents, with_clashing_columns

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [None if v is None else str(v) for v in (*[row[c] for c in COLUMNS[:-1]], text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(hashes):
    """The top hash, and for each leaf its siblings as (before, after) a level."""
    paths = [[] for _ in hashes]
    owners = [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 3, len(hashes))) for i in range(0, len(hashes), 3)]
        for run in runs:
            for i in run:
                for k in owners[i]:
                    paths[k].append(("".join(hashes[run.start : i]), "".join(hashes[i + 1 : run.stop])))
        owners = [[k for i in run for k in owners[i]] for run in runs]
        hashes = [digest(*[hashes[i] for i in run]) for run in runs]
    return hashes[0], paths


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.source].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted(groups[s], key=lambda r: (r.doc_id is not None, r.doc_id, leaf(r, r.text))) for s in names}
    trees = {s: climb([leaf(r, r.text) for r in ordered[s]]) for s in names}
    root, above = climb([trees[s][0] for s in names])
    for s, upper in zip(names, above, strict=True):
        for r, path in zip(ordered[s], trees[s][1], strict=True):
            folded = leaf(r, r.text_now)
            for before, after in path + upper:
                folded = digest(before, folded, after)
            proof = digest(*[before + after for before, after in path + upper])
            yield r.doc_id, leaf(r, r.text), trees[s][0], root, proof, folded, folded == root


@pytest.mark.parametrize("sizes", [[1], [3, 1], [28, 1, 2, 82, 4, 9]])
def test_rows_fold_to_the_root_unless_changed(spark, sizes):
    rows = [(100 * s + i, f"line {i}\nof {s}", "en", f"é{s}" if s else None, i) for s, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    check(spark, docs, F.when(F.col("doc_id") % 3 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))


def check(spark, docs, now):
    docs = docs.withColumn("text_now", now)
    found = check_rows(spark, docs, COLUMNS, {"text": "text_now"})
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(docs.collect()), key=str)


def test_odd_rows_and_an_empty_table(spark):
    docs = with_clashing_columns(odd_documents(spark), "tree", "place", "row", "hash", "key", "n")
    check(spark, docs, F.regexp_replace("text", "one", "two"))
    empty = spark.createDataFrame([], SCHEMA)
    assert check_rows(spark, empty, COLUMNS, {}).collect() == []
