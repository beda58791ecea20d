"""Search in the stored word index against a plain BM25."""

from __future__ import annotations

import math
import random

from quarry.operators import search
from quarry.plans.text_jobs import search_corpus
from tests.helpers import same_rows

SCHEMA = "line_id long, corpus string, line_no int, text string"


def best_lines(lines, queries, k):
    """``lines``: (line_id, corpus, words)."""
    mean = sum(len(words) for _, _, words in lines) / len(lines)
    found = []
    for query in queries:
        scores = []
        for line_id, corpus, words in lines:
            hits = set(query.split(" ")) & set(words)
            score = 0
            for word in hits:
                f, n = sum(word in other for _, _, other in lines), words.count(word)
                idf = math.log(1 + (len(lines) - f + 0.5) / (f + 0.5))
                score += idf * 2.2 * n / (n + 0.3 + 0.9 * len(words) / mean)
            if hits:
                scores.append((-round(score, 6), line_id, corpus))
        found += [(query, i, line_id, corpus, -s) for i, (s, line_id, corpus) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_the_best_lines_are_found_and_the_index_answers_again(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["the", "The", "été", "\U0001f600", *[f"w{i}" for i in range(30)]]
    rows = [(i, f"f{i % 5}", i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(150)]
    lines = [(i, corpus, text.split(" ")) for i, corpus, _, text in rows]
    rows += rows[:20] + [(500, "f0", 1, None), (501, "f0", 2, "   "), (502, "f1", 1, "the\r\nw1 w2")]
    lines.append((502, "f1", ["the", "w1", "w2"]))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/corpus_lines.parquet")
    queries = ["the w1 w1 w2", "été", "nowhere", "\U0001f600 The nowhere"]
    assert same_rows(search_corpus(spark, str(tmp_path), queries, k=7), best_lines(lines, queries, 7), digits=5)
    search.write_index(docs.dropDuplicates(["line_id"]), f"{tmp_path}/index")
    for more in (["w3 w4"], ["w5", "w6 the"]):
        assert same_rows(search.search(spark, f"{tmp_path}/index", more, 500), best_lines(lines, more, 500), digits=5)
