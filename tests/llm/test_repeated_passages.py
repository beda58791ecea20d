"""Repeated passages against a lookup of all fifty-word windows."""

from __future__ import annotations

import random
from collections import defaultdict

from quarry.llm.repeated_passages import find_repeated_document_passages, find_repeated_passages
from tests.llm.odd_rows import SCHEMA, odd_documents, with_clashing_columns


def expected(rows):
    where = defaultdict(set)
    words = [(text or "").split() for _, text in rows]
    for i, w in enumerate(words):
        for s in range(len(w) - 49):
            where[tuple(w[s : s + 50])].add(i)
    found = []
    for i, w in enumerate(words):
        covered = {s + k for s in range(len(w) - 49) if len(where[tuple(w[s : s + 50])]) > 1 for k in range(50)}
        starts = [k for k in sorted(covered) if k - 1 not in covered]
        found += [(rows[i][0], s, next(k for k in range(s, len(w) + 1) if k not in covered) - s) for s in starts]
    return sorted(found, key=str)


def test_passages_match_a_lookup_of_all_windows(spark):
    rng = random.Random(4)
    some = lambda n: [f"w{rng.randint(0, 9999)}" for _ in range(n)]
    shared = [some(n) for n in (49, 50, 51, 80, 400)]
    texts = []
    for passage in shared:
        for _ in range(4):
            cut = passage[rng.randint(0, 3) :] if len(passage) > 60 else passage
            texts.append(" ".join([*some(rng.randint(0, 60)), *cut, *some(rng.randint(0, 60))]))
    texts += [" ".join([*shared[1], *shared[3]]), " ".join(some(300)), " ".join(shared[4]), " ".join(shared[4])]
    docs = with_clashing_columns(odd_documents(spark, texts), "page", "n", "keys", "start", "own")
    rows = docs.select("doc_id", "text").collect()
    assert sorted(map(tuple, find_repeated_passages(spark, docs).collect()), key=str) == expected(rows)


def test_the_documents_table_and_an_empty_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, find_repeated_document_passages(spark, small_dir).collect()), key=str) == expected(rows)
    assert find_repeated_passages(spark, spark.createDataFrame([], SCHEMA)).collect() == []
