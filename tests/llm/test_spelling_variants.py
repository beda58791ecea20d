"""Near words, forms and roots against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm.spelling_variants import group_variants, letter_runs, vocabulary

WORDS = "word string, n long"


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    found = {}
    for word, n in counts.items():
        close = [w for w in counts if near(word, w)]
        form = min(close, key=lambda w: (-counts[w], w), default=None)
        found[word] = (len(close), form if form and counts[form] >= 5 * n else None)
    for word, (n_near, form) in found.items():
        root = word
        while found[root][1]:
            root = found[root][1]
        yield word, counts[word], n_near, form, counts.get(form), root


@pytest.mark.parametrize("most_blocks", [1 << 22, 1])
def test_variants_match_all_pairs(spark, most_blocks):
    rng = random.Random(3)
    counts = {"x" * 3000: 5, "x" * 2999: 80, "x" * 2999 + "y": 9}
    for _ in range(40):
        word = "".join(rng.choices("abéÿÀ", k=rng.randint(6, 9)))
        for _ in range(8):
            counts[word] = int(5 * 6 ** rng.randint(0, 5))
            i, letter = rng.randrange(len(word)), rng.choice("ab×")
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])
    rows = spark.createDataFrame(list(counts.items()), WORDS).selectExpr("*", "'extra' AS near", "'extra' AS form")
    found = group_variants(spark, rows, most_blocks=most_blocks).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(counts), key=str)


def test_words_are_runs_of_letters(spark):
    texts = [None, "", "short ones", "Über-Größe GROSSES grosses\ngrosses, ÀÉÎÕÜŸ x_grosses9grosses", "grosses " * 3]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = docs.select(letter_runs(docs.text).alias("words"))
    assert [r.words for r in words.collect()] == [
        re.findall("[a-zÀ-ÿ]{6,}", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts
    ]
    assert vocabulary(words.selectExpr("explode(words) word")).collect() == [("grosses", 8)]


def test_an_empty_vocabulary_and_unsuitable_words(spark):
    assert group_variants(spark, spark.createDataFrame([], WORDS)).collect() == []
    with pytest.raises(Exception, match="words must consist of"):
        group_variants(spark, spark.createDataFrame([("num83r", 9)], WORDS)).collect()
