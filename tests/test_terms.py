"""Phrases, distinctive words, topics and text files against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from quarry.functions.word_blocks import BLOCK_SUMS, squares_of_block
from quarry.plans import topics
from quarry.plans.text_jobs import distinctive_words, find_misspellings, find_phrases, trending_words
from tests import plain_clustering as plain
from tests.helpers import same_rows

SCHEMA = "line_id long, corpus string, line_no int, text string"


def words_of(line):
    return [""] if line == "" else line.rstrip(" ").split(" ") if line.strip(" ") else []


def corpus(spark, folder):
    """Made-up lines of few words, with copies, nulls, blank lines and line breaks."""
    rng = random.Random(2)
    vocabulary = ["the", "The", "of", "fox", "dog", "é", "\U0001f600", "￮", "", "a\tb", *[f"w{i}" for i in range(12)]]
    rows = [(i, f"f{i % 7}", i, " ".join(rng.choices(vocabulary[i % 7 :], k=rng.randint(1, 9)))) for i in range(120)]
    rows += [(200, "f0", 1, "the fox\r\nthe fox\n\nthe fox\r"), (201, "f1", 1, None), (202, "empty", 1, "  "), (203, "f9", 1, "")]
    rows += rows[:20] * 3
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/corpus_lines.parquet")
    once = {r[0]: r for r in rows}.values()
    return [(r[1], words_of(line)) for r in once if r[3] is not None for line in re.split("\r\n|\r|\n", r[3])]


def utf16(word):
    return word.encode("utf-16-be")


def term_scores(lines):
    counts, holding = defaultdict(Counter), Counter()
    for name, words in lines:
        counts[name].update(words)
    counts = {f: c for f, c in counts.items() if c}
    for c in counts.values():
        holding.update(c.keys())
    return {f: {w: (n, holding[w], n * math.log(len(counts) / holding[w])) for w, n in c.items()} for f, c in counts.items()}, len(counts)


def test_phrases_follow_each_other_more_than_chance(spark, tmp_path):
    pairs = Counter(p for _, words in corpus(spark, tmp_path) for p in zip(words, words[1:]))
    total, a, b = sum(pairs.values()), Counter(), Counter()
    for (first, second), n in pairs.items():
        a[first] += n
        b[second] += n
    found = []
    for (x, y), n in pairs.items():
        p, q = a[x], b[y]
        cells = [(n, p * q), (p - n, p * (total - q)), (q - n, (total - p) * q), (total - p - q + n, (total - p) * (total - q))]
        if n * total > p * q:
            found.append((round(2 * sum(o * math.log(o * total / e) for o, e in cells if o), 3), x, y, n))
    found.sort(key=lambda r: (-r[0], utf16(r[1]), utf16(r[2])))
    expected = [(i, x, y, n, score) for i, (score, x, y, n) in enumerate(found[:30], 1)]
    assert same_rows(find_phrases(spark, str(tmp_path), k=30), expected, digits=3)


def test_distinctive_words_are_the_best_of_each_file(spark, tmp_path):
    scores, n_files = term_scores(corpus(spark, tmp_path))
    expected = []
    for name, words in scores.items():
        ranked = sorted((-round(s, 6), utf16(w), w, n, df) for w, (n, df, s) in words.items() if df < n_files)
        expected += [(name, i, w, n, df, -s) for i, (s, _, w, n, df) in enumerate(ranked[:5], 1)]
    assert same_rows(distinctive_words(spark, str(tmp_path), k=5), expected)


def test_files_are_grouped_like_points(spark, out_dir, tmp_path):
    scores, _ = term_scores(corpus(spark, tmp_path))
    vocabulary = sorted({w for words in scores.values() for w in words})
    points = {}
    for name, words in scores.items():
        vector = [words.get(w, (0, 0, 0.0))[2] for w in vocabulary]
        length = math.sqrt(sum(x * x for x in vector))
        points[name] = (1, [x / length if length else 0.0 for x in vector])
    for k in (3, 20):
        centers, _, _ = plain.cluster(points, k, 3, 42)
        expected = [(f, *plain.nearest(x, centers)[::-1]) for f, (_, x) in points.items()]
        assert same_rows(topics.group_files_by_topic(spark, str(tmp_path), k=k), expected)


def test_word_vectors_stay_in_place_while_files_are_grouped(spark, tmp_path):
    rows = [(f"f{i % 9}", f"w{i % 31}", 1 + i % 3) for i in range(9 * 31) if i % 4]
    spark.createDataFrame(rows, "corpus string, word string, n long").write.parquet(str(tmp_path / "counts"))
    vectors = topics.file_vectors(spark, spark.read.parquet(str(tmp_path / "counts")))
    try:
        found = [(r["block"], r["corpus"]) for r in vectors.collect()]
        assert len(found) == len(set(found)) < len(rows)  # a row holds many words
        seeded = vectors.withColumn("clusters", F.when(F.col("corpus") == "f1", F.array(F.lit(0))))
        sums = seeded.groupBy("block").applyInArrow(squares_of_block([1]), BLOCK_SUMS)
        plan = sums._jdf.queryExecution().executedPlan().toString()
        above = plan[: plan.index("InMemoryTableScan")]
        assert "Exchange" not in above and "Sort" not in above
    finally:
        vectors.unpersist()


def test_words_trend_against_the_week_before(spark, tmp_path):
    rng = random.Random(5)
    start = datetime(2026, 1, 4, 22, tzinfo=UTC)  # a Sunday evening
    rows = []
    for i in range(300):
        hours = rng.choice([0, 1, 2, 3, 30, 200, 300, 800, 900])  # two weeks stay empty
        words = rng.choices(["a", "b", "", "\U0001f600", "\uffee", *[f"w{hours % 7}{j}" for j in range(4)]], k=5)
        rows.append((i, "f", i, " ".join(words), start + timedelta(hours=hours)))
    rows += rows[:30] + [(900, "f", 1, None, start), (901, "f", 1, " ", start + timedelta(days=14))]
    spark.createDataFrame(rows, SCHEMA + ", ingested_at timestamp").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    weeks = defaultdict(Counter)
    for _, _, _, text, at in {r[0]: r for r in rows}.values():
        day = at.date()
        weeks[day - timedelta(days=day.weekday())].update(words_of(text or " "))
    expected = []
    for week, counts in weeks.items():
        old = weeks.get(week - timedelta(days=7), Counter())
        t, p = counts.total(), old.total()
        found = []
        for word, n in counts.items() if t and p else ():
            m, s = old[word], t + p
            cells = [(n, (n + m) * t), (m, (n + m) * p), (t - n, (s - n - m) * t), (p - m, (s - n - m) * p)]
            if n * p > m * t:
                found.append((-round(2 * sum(o * math.log(o * s / e) for o, e in cells if o), 3), utf16(word), word, n, m))
        expected += [(week, i, w, n, m, -x) for i, (x, _, w, n, m) in enumerate(sorted(found)[:4], 1)]
    assert date(2026, 1, 5) in {r[0] for r in expected}
    assert same_rows(trending_words(spark, str(tmp_path), k=4), expected, digits=3)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_rare_words_near_frequent_ones_are_slips(spark, tmp_path):
    rng = random.Random(6)
    counts = {"": 60, "a": 50, "word": 90, "ward": 90, "words": 30, "na\u00efve": 40, "\U0001f600abc": 40, "\uffeeabc": 40, "x" * 5000: 1}
    for base in list(counts)[2:8]:
        for _ in range(25):
            i = rng.randrange(len(base) + 1)
            slip = base[:i] + rng.choice(["", "a", "r", "\U0001f600"]) + base[i + rng.randint(0, 1) :]
            counts.setdefault(slip, rng.randint(1, 4))
    counts |= {"wrod": 1, "abc": 1, "b": 1, "zabc": 2}
    lines = [(i, "f", i, " ".join([w] * n) + " .") for i, (w, n) in enumerate(counts.items())]
    spark.createDataFrame(lines + lines[:9], SCHEMA).write.parquet(f"{tmp_path}/corpus_lines.parquet")
    counts["."] = len(lines)
    for min_length, ratio in ((4, 10), (1, 20)):
        expected = []
        for word, n in counts.items():
            near = [(-m, utf16(w), w) for w, m in counts.items() if abs(len(w) - len(word)) < 2 and one_edit(word, w)]
            if near and len(word) >= min_length and -min(near)[0] >= ratio * n:
                expected.append((word, n, min(near)[2], -min(near)[0]))
        assert len(expected) > 20
        assert same_rows(find_misspellings(spark, str(tmp_path), min_length, ratio), expected)
