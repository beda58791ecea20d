"""Words, word windows and match positions as built-in column expressions.

An expression that reads an array more than once repeats the work that made the array.
So the functions that need several steps take a DataFrame and add a column a step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: the space and the control characters tab to CR.
SEPARATORS = " \t\n\x0b\f\r"
SEPARATOR_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a whole text; a null, empty or blank text has none."""
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SEPARATOR_RUN, -1)).otherwise(
        F.array().cast("array<string>")
    )


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of every word of a text, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _joined(left: str, right: str, distance: int) -> Column:
    """Hashes of windows made of one that starts here and one ``distance`` words on.
    Past the end of the text they hold garbage, which the callers cut off."""
    later = F.slice(right, distance + 1, F.size(right))
    return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))


def with_window_hashes(df: DataFrame, hashes: str, size: int, name: str) -> DataFrame:
    """Add ``name``: a hash of every window of ``size`` words (5 or 8), from the words'
    hashes in column ``hashes``. Texts with fewer words have none."""
    df = df.withColumn(f"{name}_2", _joined(hashes, hashes, 1))
    df = df.withColumn(f"{name}_4", _joined(f"{name}_2", f"{name}_2", 2))
    last = {5: hashes, 8: f"{name}_4"}[size]
    df = df.withColumn(name, _joined(f"{name}_4", last, 4))
    whole = F.greatest(F.size(hashes) - (size - 1), F.lit(0))
    return df.withColumn(name, F.slice(name, F.lit(1), whole)).drop(f"{name}_2", f"{name}_4")


SPANS = "array<struct<start:int,end:int,match:string>>"


def match_spans(text: Column, pattern: str, holds: str | None = None) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in a text as an array of
    structs (start, end, match). Positions count code points; the end is exclusive.
    ``pattern`` must not match the empty string. ``holds`` is a cheap pattern found in
    every text with a match. A null text has no matches."""
    none = F.array().cast(SPANS)
    span = lambda at, x: F.struct(
        (at + F.length(x["gap"])).alias("start"),
        (at + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
        x["match"].alias("match"),
    )
    # The text alternates between gaps and matches, and ends with a gap.
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
    )
    walked = F.aggregate(
        F.filter(pieces, lambda x: x["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, x: F.struct(
            span(done["at"], x)["end"].alias("at"),
            F.concat(done["spans"], F.array(span(done["at"], x))).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    found = text.rlike(pattern) if holds is None else text.rlike(holds) & text.rlike(pattern)
    return F.when(found, walked).otherwise(none)


def of_kind(spans: Column, kind: str, order: int, keep=None) -> Column:
    """``spans`` as structs (order, start, end, kind, match), those that ``keep`` (a
    condition on the matched text) accepts."""
    kept = spans if keep is None else F.filter(spans, lambda s: keep(s["match"]))
    return F.transform(
        kept,
        lambda s: F.struct(
            F.lit(order).alias("order"), s["start"].alias("start"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), s["match"].alias("match"),
        ),
    )


def spans_text(spans: Column) -> Column:
    """Spans as one string: ``kind:start:end``, joined by commas in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
