"""The mix of sources: targets, whole copies and odd rows."""

from __future__ import annotations

import re
import subprocess
import sys
from collections import defaultdict

import pytest

from quarry.llm.mixing import mix_document_sources, mix_documents, share_words, weights_in_turn
from tests.llm.odd_rows import SCHEMA, odd_documents, with_clashing_columns


def test_targets_stop_at_the_cap_and_the_rest_is_shared():
    sizes = {"a": 100, "b": 1000, "c": 10, None: 500}
    weights = weights_in_turn(list(sizes))
    assert weights == {"a": 3, "b": 1, "c": 2, None: 3}
    targets = share_words(sizes, weights)
    assert targets["a"] == 200 and targets["c"] == 20 and targets[None] == 1000
    assert sum(targets.values()) == pytest.approx(1.5 * 1610)
    assert share_words({}, {}) == {}


def test_sources_meet_their_targets_in_whole_copies(spark, small_dir):
    rows = mix_document_sources(spark, small_dir).collect()
    texts = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].text or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        taken[texts[r.doc_id].source] += r.taken
        target[texts[r.doc_id].source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    assert sorted(rows) == sorted(mix_document_sources(spark, small_dir).collect())


def test_a_hot_group_of_equal_sizes_is_split_exactly(spark):
    rows = [(i, "one two three", "en", "a", 0) for i in range(1000)] + [(2000, "word " * 5000, "en", "b", 0)]
    rows = mix_documents(spark, spark.createDataFrame(rows, SCHEMA), lambda names: {"a": 1.0, "b": 3.9}).collect()
    a = [r for r in rows if r.source == "a"]
    assert abs(sum(r.mix_copies * 3 for r in a) - a[0].mix_target) <= 2 and {r.mix_copies for r in a} <= {0, 1, 2}


def test_odd_rows_and_an_empty_table(spark):
    docs = with_clashing_columns(odd_documents(spark), "size", "part", "mix_copies", "row", "n", "target")
    rows = mix_documents(spark, docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.mix_copies <= 2 and r.size == "extra" for r in rows)
    assert all(r.mix_copies == 1 for r in rows if not r.mix_size)
    assert mix_documents(spark, spark.createDataFrame([], SCHEMA)).collect() == []


COUNTING = """
import resource
import pyarrow as pa
from quarry.llm.mixing import word_count
texts = pa.array(["two words" + " more" * 20_000] * 400)
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
assert word_count.func(texts).to_pylist() == [20_002] * 400
print(1024 * (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) / texts.nbytes)
"""


def test_counting_words_needs_little_memory_beside_the_texts():
    out = subprocess.run([sys.executable, "-c", COUNTING], check=True, timeout=300, capture_output=True, text=True)
    assert float(out.stdout) < 2
