"""Dated block lists against worked examples. The lists are made up."""

from __future__ import annotations

from datetime import date

from quarry.llm.url_filter import judge_captures

CHANGES = [
    ("ads", "Bad.example", True, date(2025, 1, 10)),
    ("ads", "bad.example", False, date(2025, 2, 1)),
    ("ads", "bad.example", True, date(2025, 3, 1)),
    ("ads", "both.example", False, date(2025, 1, 1)),
    ("ads", "both.example", True, date(2025, 1, 1)),
    ("pages", "http://good.example/one/", True, date(2025, 1, 1)),
    ("pages", None, True, date(2025, 1, 1)),
    ("pages", "late.example", True, None),
]
CAPTURES = [
    ("http://bad.example/", date(2025, 1, 9), []),
    ("http://bad.example/", date(2025, 1, 10), ["bad.example"]),
    ("https://u:p@A.B.BAD.example:8080/x?y#z", date(2025, 1, 31), ["bad.example"]),
    ("http://bad.example", date(2025, 2, 1), []),
    ("//bad.example./q", date(2026, 2, 1), ["bad.example"]),
    ("http://notbad.example", date(2025, 1, 20), []),
    ("http://both.example", date(2025, 1, 20), ["both.example"]),
    ("http://good.example/one#here", date(2025, 1, 20), ["good.example/one"]),
    ("http://good.example/one/two", date(2025, 1, 20), []),
    ("http://late.example/", date(2026, 1, 1), []),
    ("http://bad.example", None, []),
    (None, date(2025, 1, 20), []),
    ("", date(2025, 1, 20), []),
    ("a." * 20_000 + "bad.example", date(2025, 1, 20), ["bad.example"]),
    ("http://" + "a" * 300 + ".bad.example/x", date(2025, 1, 20), ["bad.example"]),
]


def test_captures_meet_the_entries_of_their_day(spark):
    changes = spark.createDataFrame(CHANGES, "list string, entry string, added boolean, day date")
    rows = [(i, *c, "extra") for i, c in enumerate(CAPTURES + CAPTURES[:2])]
    captures = spark.createDataFrame(rows, "id int, url string, fetched_on date, right array<string>, entry string")
    found = judge_captures(spark, captures, changes).collect()
    assert len(found) == len(rows)
    assert all([x.entry for x in r.blocked_by] == r.right and r.entry == "extra" for r in found)
    assert judge_captures(spark, captures.limit(0), changes).collect() == []
    assert not any(r.blocked_by for r in judge_captures(spark, captures, changes.limit(0)).collect())
