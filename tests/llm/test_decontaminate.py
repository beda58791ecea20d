"""Benchmark passages in documents, against a comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

from quarry.llm import decontaminate
from quarry.llm.decontaminate import find_benchmark_leaks, find_benchmark_passages
from quarry.plans.common import materialize
from tests.llm.odd_rows import SCHEMA, odd_documents, with_clashing_columns


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def expected(docs, items):
    found = set()
    for doc_id, text in docs:
        words = (text or "").lower().split()
        for item_id, item in items:
            item = (item or "").lower().split()
            own = shingles(item)
            if 0 < len(item) < 5 and any(words[i : i + len(item)] == item for i in range(len(words))):
                found.add((doc_id, item_id))
            if len(item) < 5 or not own.keys() & shingles(words).keys():
                continue
            for start in range(max(1, len(words) - 4)):
                window = shingles(words[start : start + len(item)])
                if 100 * (own & window).total() >= 80 * (own | window).total():
                    found.add((doc_id, item_id))
                    break
    return found


def test_leaks_match_all_windows(spark):
    rng = random.Random(1)
    some = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    items = [some(rng.choice([5, 14, 30, 60])) for _ in range(20)] + [["short", "one"], ["same", "word"] * 10, some(4), ["one"]]
    texts = []
    for item in items:
        changed = list(item)
        changed[-1] = "other"
        half = item[: len(item) // 2]
        middle = [*item[: len(item) // 2], "x", *item[len(item) // 2 + 1 :]]
        for passage in (item, changed, half, middle, item[1:]):
            texts.append(" ".join([*some(rng.randint(0, 40)), *passage, *some(rng.randint(0, 40))]).title())
    docs = with_clashing_columns(odd_documents(spark, texts), "page", "start", "size", "print", "item_id")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, "")], "item_id long, text string")
    rows = find_benchmark_passages(spark, docs, benchmark).collect()
    right = expected(docs.select("doc_id", "text").collect(), benchmark.collect())
    assert {(r.doc_id, r.item_id) for r in rows} == right and len(rows) == len(right)
    assert all(r.percent >= 80 for r in rows)


def test_passages_at_the_limit_are_found(spark):
    rng = random.Random(3)
    some = lambda n: [f"w{rng.randint(0, 99999)}" for _ in range(n)]
    items = [some(184) for _ in range(400)]
    docs = [(i, " ".join([*item[:164], *some(20)]), None, None, None) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    rows = find_benchmark_passages(spark, spark.createDataFrame(docs, SCHEMA), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.percent) for r in rows) == [(i, i, 80) for i in range(len(items))]


def test_the_documents_table_and_empty_tables(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = find_benchmark_leaks(spark, small_dir).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == expected(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    none = spark.createDataFrame([], SCHEMA)
    assert find_benchmark_passages(spark, none, items).collect() == []
    assert find_benchmark_passages(spark, docs, items.limit(0)).collect() == []


def test_a_phrase_that_many_items_share_lays_no_windows(spark, monkeypatch):
    rng = random.Random(4)
    some = lambda n: " ".join(f"w{rng.randint(0, 99999)}" for _ in range(n))
    texts = [f"what is the value of {some(15)}" for _ in range(400)]
    stored = []
    monkeypatch.setattr(decontaminate, "materialize", lambda s, df: stored.append(materialize(s, df)) or stored[-1])
    docs = spark.createDataFrame([(i, x, None, None, None) for i, x in enumerate(texts[:200])], SCHEMA)
    benchmark = spark.createDataFrame(list(enumerate(texts[200:])), "item_id long, text string")
    assert find_benchmark_passages(spark, docs, benchmark).collect() == []
    assert all(df.count() == 0 for df in stored[1:])
