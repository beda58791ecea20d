"""Near duplicates by min-max hashing against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quarry.llm.minmax_duplicates import GROUPS, band_keys, deduplicate_documents, find_near_duplicates
from tests.llm.odd_rows import SCHEMA, odd_documents, with_clashing_columns


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))
    for i, s in enumerate(sets):
        for j in range(i):
            both = len(s & sets[j])
            if both and 100 * both >= 80 * (len(s) + len(sets[j]) - both) and root[i] != root[j]:
                root = [root[i] if r == root[j] else r for r in root]
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None]
        smallest = min(ids, default=None)
        yield doc_id, len(sets[i]), smallest, None if None in (doc_id, smallest) else doc_id == smallest


@pytest.mark.parametrize("block_sets", [1000, 4])
def test_groups_match_all_pairs(spark, block_sets):
    rng = random.Random(5)
    texts = []
    for _ in range(8):
        base = [f"w{rng.randint(0, 300)}" for _ in range(rng.choice([4, 30, 90]))]
        for _ in range(rng.choice([1, 3, 18])):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"e{rng.randint(0, 5)}"
            texts.append(" ".join(words).upper() if rng.random() < 0.2 else "\n".join(words))
    docs = with_clashing_columns(odd_documents(spark, texts), "name", "n", "label", "hash", "keys", "kept")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = find_near_duplicates(spark, docs, block_sets=block_sets).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)


def test_the_documents_table_and_an_empty_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    found = deduplicate_documents(spark, small_dir).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)
    assert find_near_duplicates(spark, spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("size", [4, 200])
def test_bands_find_pairs_at_the_limit(size):
    rng = np.random.default_rng(1)
    pairs = [rng.integers(0, 2**63, size + size // 4, dtype=np.uint64) for _ in range(2000)]
    whole, part = band_keys(pairs), band_keys([p[:size] for p in pairs])
    shared = (whole == part).sum(axis=1)
    assert (shared > 0).all() and abs(shared.mean() / (2 * GROUPS) - 0.8**8) < 0.02
