"""Quality rules: repetition within a document, and lines repeated across a host's pages.

A page's own text is judged by its length and by its repeated eight-word windows. Then
every line is normalised and hashed, and the distinct documents of the same host that
hold it are counted. Lines above a limit are boilerplate and are removed; a document that
keeps too little text is rejected.

Copies of one document repeat all of its lines, which says nothing about the lines. So a
line's pages count only as far as no two of them are near copies, which share 80% of their
five-word windows. That leaves copies to the step that removes near duplicates, while pages
that are mostly menu and footer still count, each with its own text. Few lines stand on
enough pages to need the comparison.

Everything runs in built-in expressions, joins and aggregates. Rows that share a line are
counted before they are shuffled, and the joins' small sides are stored tables, so Spark
sees their size and can split a line that a third of all documents hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import with_window_hashes, word_hashes, words
from quarry.plans.common import materialize
from quarry.sources.tables import read_table

#: A line in more distinct documents of one host than this is boilerplate.
MAX_DOCUMENTS = 20
#: A document needs this many words, before and after its boilerplate is removed.
MIN_WORDS = 20
#: Most percent of a document's words that may lie in repeated eight-word windows.
MAX_REPEATED_PERCENT = 30
#: Least percent of a document's words that must remain without boilerplate.
MIN_LEFT_PERCENT = 30
#: Pages of one host are near copies if they share this many percent of their windows.
NEAR_COPY_PERCENT = 80
#: Smallest window hashes kept of a page to compare it; pages with fewer compare exactly.
SKETCH = 128

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _normal_lines(text: Column) -> Column:
    """The text's lines in lower case, with single spaces and none at either end."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[\x20\x09\x0B-\x0D]+", " ")), " ?\n ?", -1)


def _with_repeat_words(df: DataFrame, hashes: str) -> DataFrame:
    """Add ``n_repeat_words``: words inside eight-word windows found twice or more."""
    df = with_window_hashes(df, hashes, 8, "windows")
    twice = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("placed", F.when(twice, placed)).drop("windows")
    same = lambda x, i, step: F.coalesce(F.get("placed", i + step)["h"] == x["h"], F.lit(False))
    repeated = F.filter("placed", lambda x, i: same(x, i, -1) | same(x, i, 1))
    df = df.withColumn("starts", F.array_sort(F.transform(repeated, lambda x: x["i"]))).drop("placed")
    steps = F.zip_with(
        "starts", F.slice("starts", 2, F.size("starts")), lambda a, b: F.least(b - a, F.lit(8))
    )
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: n + F.coalesce(step, F.lit(8)))
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("starts")


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add to every row of ``docs`` the measures of its own text: n_words, word_chars
    (code points in words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines with a word
    that equal an earlier line) and n_repeat_words (words in eight-word windows found
    twice or more). A null text counts as empty. ``docs`` must not have columns of these
    names."""
    full = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(full, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumn("split_words", words(F.col(text))).withColumn("text_lines", lines)
    df = df.select(
        *docs.columns,
        F.size("split_words").cast("long").alias("n_words"),
        F.length(F.array_join("split_words", "")).cast("long").alias("word_chars"),
        (F.length(full) - F.length(F.regexp_replace(full, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("text_lines") - F.size(F.array_distinct("text_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("split_words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    return _with_repeat_words(df, "hashes").select(*docs.columns, *_MEASURES)


def _page_key(text: Column, host: Column) -> Column:
    """One key for all exact copies of a text on one host; a null host is a host."""
    return F.xxhash64(host, host.isNull(), text)


def _sketches(pages: DataFrame) -> DataFrame:
    """Every page (page, text) with its smallest hashes of five-word windows, or
    of words if it has less than five."""
    df = pages.select("page", word_hashes(F.lower("text")).alias("hashes"))
    df = with_window_hashes(df, "hashes", 5, "windows")
    hashes = F.when(F.size("windows") > 0, F.col("windows")).otherwise(F.col("hashes"))
    halves = F.transform(hashes, lambda h: F.shiftright(h, 32).cast("int"))
    smallest = F.slice(F.sort_array(F.array_distinct(halves)), 1, SKETCH)
    return df.select("page", smallest.alias("sketch"))


def _near_copies(a: Column, b: Column) -> Column:
    """Whether two sketches share enough of the smallest hashes of their union."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return 100 * F.size(F.array_intersect(F.array_intersect(a, b), union)) >= NEAR_COPY_PERCENT * F.size(union)


def _apart(pages: Column, max_documents: int) -> Column:
    """Of an array of pages (page, sketch), up to one more than ``max_documents`` of which no
    two are near copies."""
    return F.aggregate(
        pages,
        F.slice(pages, 1, 0),
        lambda kept, x: F.when(
            (F.size(kept) > max_documents) | F.exists(kept, lambda k: _near_copies(k["sketch"], x["sketch"])), kept
        ).otherwise(F.concat(kept, F.array(x))),
    )


def _lines_of_many(spark: SparkSession, held: DataFrame, sketches: DataFrame, max_documents: int) -> DataFrame:
    """Lines of ``held`` (line, page, row) with more than ``max_documents`` pages of which no
    two are near copies. ``sketches``: the pages' row and sketch.

    Most lines on many pages stand on different ones, and a few of these prove it. Only for
    the other lines are all pages compared: they are dealt to groups of bounded size, and
    each group keeps the pages that are no near copies of one kept before. One group with
    enough of them settles the line; otherwise the kept pages, a small share, are dealt again.
    """
    few, size = 2 * (max_documents + 1), 8 * (max_documents + 1)
    pages = F.sort_array(F.collect_list(F.struct("page", "sketch"))).alias("pages")
    counts = materialize(spark, held.groupBy("line").agg(F.count(F.lit(1)).alias("n")))
    some = held.join(counts, "line").where(F.pmod("page", F.ceil(F.col("n") / few)) == 0).select("line", "page", "row")
    some = some.join(sketches, "row").groupBy("line").agg(pages)
    found = materialize(spark, some.where(F.size(_apart(F.col("pages"), max_documents)) > max_documents).select("line"))
    counts = materialize(spark, counts.where(F.col("n") > few).join(found, "line", "left_anti"))
    held = held.join(counts, "line", "left_semi").join(sketches, "row")
    while not counts.isEmpty():
        part = F.pmod("page", F.ceil(F.col("n") / size)).alias("part")
        groups = held.join(counts, "line").select("line", part, "page", "sketch").groupBy("line", "part").agg(pages)
        groups = materialize(spark, groups.select("line", _apart(F.col("pages"), max_documents).alias("apart")))
        sizes = groups.groupBy("line").agg(F.sum(F.size("apart")).alias("n"), F.max(F.size("apart")).alias("most"))
        sizes = materialize(spark, sizes.where(F.col("n") > max_documents))
        found = found.union(sizes.where(F.col("most") > max_documents).select("line"))
        counts = sizes.where(F.col("most") <= max_documents).select("line", "n")
        held = groups.select("line", F.explode("apart").alias("kept")).select("line", "kept.*")
    return found


def boilerplate(
    spark: SparkSession, docs: DataFrame, text: str = "text", host: str = "source", max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """The boilerplate of every distinct page that has some: page (key of its text and
    host), lines (hashes of the lines to remove) and words (how many words they hold,
    repeats counted). Blank lines are never boilerplate."""
    line = F.posexplode_outer(_normal_lines(F.col(text))).alias("at", "line")
    lines = docs.select(_page_key(F.col(text), F.col(host)).alias("page"), F.col(host).alias("host"), line)
    lines = lines.where(F.length("line") > 0).select(
        "page",
        "at",
        F.xxhash64("host", F.col("host").isNull(), "line").alias("line"),
        (F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("words"),
    )
    lines = materialize(spark, lines.distinct())  # exact copies of a page give equal rows
    common = lines.groupBy("line").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") > max_documents)
    held = lines.join(materialize(spark, common), "line", "left_semi").select("line", "page").distinct()
    pages = docs.select(_page_key(F.col(text), F.col(host)).alias("page"), F.col(text).alias("text"))
    # For all pages, so that no text is shuffled. Of exact copies one row's sketch is used.
    sketches = materialize(spark, _sketches(pages).withColumn("row", F.monotonically_increasing_id()))
    held = materialize(spark, held.join(sketches.groupBy("page").agg(F.min("row").alias("row")), "page"))
    frequent = _lines_of_many(spark, held, sketches.select("row", "sketch"), max_documents)
    return (
        lines.join(materialize(spark, frequent), "line", "left_semi")
        .groupBy("page")
        .agg(F.collect_set("line").alias("lines"), F.sum("words").alias("words"))
    )


def rate_documents(
    spark: SparkSession,
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    max_documents: int = MAX_DOCUMENTS,
) -> DataFrame:
    """Every row of ``docs`` with its measures, its verdict and its text without
    boilerplate.

    Adds the columns of ``measure_text``, base_failed (too short or too repetitive by
    itself), n_boilerplate_words, kept, and clean_text. Columns of ``docs`` with one of
    these names are replaced. Null and empty texts fail; a null host is a host of its
    own; repeated rows get equal verdicts; an empty table gives an empty one.
    """
    added = {*_MEASURES, "base_failed", "n_boilerplate_words", "kept", "clean_text"}
    own = [c for c in docs.columns if c not in added - {text, host}]
    row = [F.col(f"`{c}`") for c in own if c != text]
    inner = docs.select(
        F.struct(F.lit(0).alias("none"), *row).alias("row"), F.col(text).alias("text"), F.col(host).alias("host")
    )
    inner = inner.withColumn("page", _page_key(F.col("text"), F.col("host")))
    removed = materialize(spark, boilerplate(spark, inner, "text", "host", max_documents)).select(
        "page", "lines", F.col("words").alias("removed")
    )
    # Stored before anything filters on them: a filter would repeat the steps that lead to
    # a measure, once for each time the next step mentions it.
    measured = materialize(spark, measure_text(inner.select("page", "text")).drop("text").distinct())
    rated = inner.join(materialize(spark, measured.join(removed, "page", "left")), "page")
    gone = F.coalesce("removed", F.lit(0)).cast("long")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    left = F.col("n_words") - gone
    enough = (left >= MIN_WORDS) & (100 * left >= MIN_LEFT_PERCENT * F.col("n_words"))
    key = lambda line: F.xxhash64("host", F.col("host").isNull(), F.element_at(_normal_lines(line), 1))
    clean = F.array_join(
        F.filter(F.split("text", "\n", -1), lambda line: ~F.array_contains("lines", key(line))), "\n"
    )
    rated = rated.withColumn("clean", F.when(F.col("lines").isNull(), F.col("text")).otherwise(clean))
    return rated.select(
        *[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in own],
        *_MEASURES,
        failed.alias("base_failed"),
        gone.alias("n_boilerplate_words"),
        (~failed & enough).alias("kept"),
        F.col("clean").alias("clean_text"),
    )


def rate_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document of the ``documents`` table."""
    rated = rate_documents(spark, read_table(spark, tables_dir, "documents"))
    return rated.select("doc_id", *_MEASURES, "base_failed", "kept", "n_boilerplate_words")
