"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm.similar_sets import group_near_duplicates, link_near_duplicates
from tests.llm.odd_rows import SCHEMA, odd_documents, with_clashing_columns


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    by_shingle = {}
    for i, s in enumerate(sets):
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        for j in {j for x in s for j in by_shingle[x] if j > i}:
            both = len(s & sets[j])
            if 100 * both >= 80 * (len(s) + len(sets[j]) - both):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted(((d, len(sets[i]), smallest.get(find(i))) for i, (d, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("block_sets", [1000, 4])
def test_groups_match_all_pairs(spark, block_sets):
    rng = random.Random(7)
    texts = []
    for family in range(8):
        base = [f"w{rng.randint(0, 300)}" for _ in range(rng.choice([6, 30, 90]))]
        for _ in range(rng.choice([1, 3, 18])):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"e{rng.randint(0, 5)}"
            texts.append(" ".join(words).upper() if rng.random() < 0.2 else "\n".join(words))
    rng.shuffle(texts)
    docs = with_clashing_columns(odd_documents(spark, texts), "name", "n", "label", "part", "component_id")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = link_near_duplicates(spark, docs, block_sets=block_sets).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_the_documents_table_and_an_empty_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert sorted(map(tuple, group_near_duplicates(spark, small_dir).collect()), key=str) == expected(rows)
    assert link_near_duplicates(spark, spark.createDataFrame([], SCHEMA)).collect() == []
