"""Quality rules against a plain Python version on small built documents."""

from __future__ import annotations

import re
from collections import Counter

from quarry.llm.quality import rate_documents
from tests.llm.odd_rows import SCHEMA, odd_documents, with_clashing_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_measures_match_a_plain_version(spark):
    phrase = "one two three four five six seven eight nine ten"
    texts = [
        f"{phrase} {phrase}",
        f"{phrase} x {phrase} y one two three four five six seven eight",
        " ".join(str(i % 9) for i in range(50)),
        "a | b | c\na | b | c\n## $ % & <b>\n\n\n",
    ]
    docs = with_clashing_columns(odd_documents(spark, texts), "n_words", "page", "row", "lines", "hashes", "kept")
    rows = rate_documents(spark, docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n_words, *_, n_repeat = expected = measures(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.text
        assert r.base_failed == (n_words < 20 or 100 * n_repeat > 30 * n_words)
        assert not (r.kept and r.base_failed)
        assert r.page == r.row == "extra"


def test_lines_of_many_pages_go_and_their_pages_with_them(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    menu = "Home about us contact and all of the other links of this menu that every page repeats again and again"
    rows = [(i, f"{menu}\n{own(i, 40)}", None, "a", 0) for i in range(6)]
    rows += [(10, f"{menu.upper()}  \n{own(10, 5)}", None, "a", 0), (11, f"{menu}\n{own(11, 5)}", None, "b", 0)]
    copied = f"{own(20, 15)}\n{own(21, 15)}"
    rows += [(20 + i, copied, None, "a", 0) for i in range(9)]
    rows += [(40 + i, f"{copied}\n{own(40 + i, 2)}", None, "a", 0) for i in range(9)]
    rated = {r.doc_id: r for r in rate_documents(spark, spark.createDataFrame(rows, SCHEMA), max_documents=5).collect()}
    assert all(rated[i].kept and rated[i].clean_text == own(i, 40) for i in range(6))
    assert not rated[10].kept and rated[10].clean_text == own(10, 5)
    assert rated[11].kept and rated[11].clean_text == rated[11].text  # the menu is rare on this host
    assert all(rated[i].kept for i in [*range(20, 29), *range(40, 49)])  # copies are no boilerplate


def test_lines_of_mostly_template_pages_go(spark):
    part = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    template = f"{part('menu', 30)}\n{part('footer', 30)}"
    rows = [(i, f"{template}\n{part(f'w{i}x', 40)}", None, "a", 0) for i in range(150)]
    rows += [(200 + i, f"{template}\n{part(f'w{i}y', 18)}", None, "a", 0) for i in range(3)]
    # Near copies on another host, more than are compared at a time.
    copied = "\n".join(part(f"copy{k}x", 20) for k in range(5))
    rows += [(300 + i, f"{copied}\n{part(f'w{i}z', 2)}", None, "b", 0) for i in range(150)]
    rated = {r.doc_id: r for r in rate_documents(spark, spark.createDataFrame(rows, SCHEMA), max_documents=5).collect()}
    assert all(rated[i].kept and rated[i].clean_text == part(f"w{i}x", 40) for i in range(150))
    assert all(not rated[200 + i].kept and rated[200 + i].n_boilerplate_words == 60 for i in range(3))
    assert all(rated[300 + i].kept and rated[300 + i].n_boilerplate_words == 0 for i in range(150))


def test_an_empty_table_gives_an_empty_table(spark):
    assert rate_documents(spark, spark.createDataFrame([], SCHEMA)).collect() == []
