"""Small documents with the odd cases that every text operator must accept."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a b c d",
    "a b c d e",
    "no break   wide \U0001f600 emoji été",
    "same words here again and again " * 40,
    "x" * 30_000,
    "1 " * 5_000,
    "line one of it\r\n\r\nline one of it\n\n  line one  of it ",
]


def odd_documents(spark, texts=()):
    """The odd texts, ``texts``, one row twice, one id with two texts, and null columns."""
    rows = [(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in enumerate([*ODD_TEXTS, *texts])]
    rows += [rows[4], (5, "another text under a used id", None, None, None), (None, "no id at all", "en", "host0", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_columns(docs, *names):
    """``docs`` with extra columns of the names an operator is likely to use itself."""
    return docs.selectExpr("*", *[f"'extra' AS `{n}`" for n in names])
