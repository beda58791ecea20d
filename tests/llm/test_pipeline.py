"""The corpus pipeline: every stage does its work and keeps clean documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.odd_rows import SCHEMA, odd_documents, with_clashing_columns


def test_stages_drop_what_they_should(spark, tmp_path, out_dir):
    rng = random.Random(2)
    some = lambda n: " ".join(f"w{rng.randint(0, 99999)}" for _ in range(n))
    item = some(30)
    clean = [some(60) for _ in range(30)]
    texts = [*clean, clean[0], clean[1] + " more", f"{some(20)} {item} {some(20)}", "too short", "again and again " * 30]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        left.append({r.doc_id for r in docs.collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert left == [set(range(33)), set(range(30)) | {32}, set(range(30))]
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in final} <= set(range(30)) and len(final) > 30


def test_copies_without_an_id_are_dropped(spark, small_dir):
    a, b = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [(i, t, "en", "s", 1) for i, t in [(7, a), (None, a), (None, f"{a} more"), (None, b), (None, b), (None, f"{b} more")]]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), small_dir).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "b"), (7, "a")]


def test_stages_take_odd_and_empty_tables(spark, small_dir):
    odd = with_clashing_columns(odd_documents(spark), "text_hash", "copy", "same", "page")
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd, odd.limit(0)):
            rows = stage(spark, docs, small_dir).collect()
            assert (not rows if docs is not odd else len(rows) <= 2 * odd.count()), name
