"""Benchmark decontamination: documents that hold a benchmark item, nearly word by word.

1. A similar passage can't lack all of an item's rarest shingles, a fifth of them and one
   more. Only documents that share one of these may hold the item. There, windows as long as
   the item are laid wherever a shingle is shared.
2. Every window and item gets a 64-bit SimHash of its words. Fingerprints are cut into one
   block more than the largest distance allowed, so two within that distance agree in a
   whole block; joining on the blocks finds all of them.
3. Candidates are compared exactly: shingles weighted by how often they occur, and the sum
   of the smaller weights over the sum of the larger ones must reach 80%.

Items of fewer than five words are one shingle, all of them, and found where they stand.

Only the benchmark's shingles are broadcast, after they were counted; a benchmark too large
for that is joined by shuffles. All steps are built-in expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import with_window_hashes, word_hashes, words
from quarry.plans.common import broadcast_if_small, materialize
from quarry.sources.tables import read_table

SHINGLE = 5
#: Least similarity, in percent.
PERCENT = 80
#: Blocks of a fingerprint. Fingerprints up to BLOCKS - 1 bits apart are found. Texts that share
#: 80% of their shingles are ten bits apart on average, and about one pair in 10,000 more than 21.
BLOCKS = 22


def simhash(hashes: Column) -> Column:
    """The 64-bit SimHash of an array of word hashes: each bit is what most words have."""
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    none = F.lit(0).cast("long")
    set_bit = lambda bit: F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        none,
        lambda done, bit: done.bitwiseOR(F.when(2 * ones(bit) > F.size(hashes), set_bit(bit)).otherwise(none)),
    )


def _by_block(df: DataFrame) -> DataFrame:
    """A row for each block of the fingerprint ``print``, with the block's number and value."""
    ends = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    values = [
        F.shiftrightunsigned("print", start).bitwiseAND(F.lit((1 << (end - start)) - 1)) for start, end in zip(ends, ends[1:])
    ]
    return df.select("*", F.posexplode(F.array(*values)).alias("block", "value"))


def _with_weighted(df: DataFrame) -> DataFrame:
    """Add to texts given by their words' hashes (column hashes): weighted, each shingle with
    the number of its occurrence, so that equal ones differ, in order."""
    df = with_window_hashes(df, "hashes", SHINGLE, "shingles").withColumn("shingles", F.sort_array("shingles"))
    times = lambda h, i: F.struct(h.alias("h"), (i + 1 - F.array_position("shingles", h)).alias("time"))
    return df.withColumn("weighted", F.transform("shingles", times)).drop("shingles")


def _rarest_shingles(items: DataFrame) -> DataFrame:
    """Of each item the shingles found in the fewest items, so many that a similar text can't
    lack them all: item_id, h."""
    each = items.select("item_id", F.explode("weighted").alias("w"), F.size("weighted").alias("n")).select("item_id", "n", "w.*")
    spread = each.groupBy("h").agg(F.count_distinct("item_id").alias("held_by"))
    ordered = F.sort_array(F.collect_list(F.struct("held_by", "h", "time")))
    first = F.slice(ordered, F.lit(1), F.first("n") - F.ceil(PERCENT * F.first("n") / 100).cast("int") + 1)
    return each.join(spread, "h").groupBy("item_id").agg(first.alias("first")).select("item_id", F.explode("first.h").alias("h")).distinct()


def _short_passages(hashed: DataFrame, items: DataFrame) -> DataFrame:
    """Where pages (page, hashes) hold ``items`` of fewer words than a shingle, word by word:
    page, item_id, start, size."""

    def windows(size: int) -> Column:
        joined = F.col("hashes")
        for k in range(1, size):
            joined = F.zip_with(joined, F.slice("hashes", k + 1, F.size("hashes")), lambda a, b: F.xxhash64(a, b))
        return F.slice(joined, F.lit(1), F.greatest(F.size("hashes") - size + 1, F.lit(0)))

    sizes = [r["size"] for r in items.select("size").distinct().collect()]  # at most four
    found = hashed.select("page", F.lit(0).alias("item_id"), F.lit(0).alias("start"), F.lit(0).alias("size")).limit(0)
    for size in sizes:
        own = items.where(F.col("size") == size).select("item_id", windows(size)[0].alias("h"))
        places = hashed.select("page", F.posexplode(windows(size)).alias("start", "h"))
        found = found.union(places.join(F.broadcast(own), "h").select("page", "item_id", "start", F.lit(size)))
    return found


def find_benchmark_passages(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, start_word and n_words (the
    most similar window), percent (its similarity) and text_hash (xxhash64 of the document's
    text, which finds documents without an id). One row for each document and item.

    Words are compared in lower case. Items without words are never found; null texts hold
    nothing. Rows of ``docs`` that
    equal each other in id and text count once, and documents with a null id are reported
    under it. Other columns are not read; empty tables give an empty one.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), word_hashes(F.lower(F.col(item_text))).alias("hashes"))
    items = items.withColumns({"size": F.size("hashes"), "print": simhash(F.col("hashes"))})
    items = materialize(spark, _with_weighted(items.where("size > 0")))
    short, items = items.where(F.col("size") < SHINGLE), items.where(F.col("size") >= SHINGLE)
    ordered = with_window_hashes(items.select("item_id", "size", "hashes"), "hashes", SHINGLE, "shingles")
    seeds = ordered.select("item_id", "size", F.posexplode_outer("shingles").alias("offset", "h"))

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    docs = docs.withColumn("page", F.xxhash64("text"))
    hash_words = lambda pages: pages.select("page", word_hashes(F.lower(F.col("text"))).alias("hashes"))
    places = lambda pages: with_window_hashes(hash_words(pages), "hashes", SHINGLE, "shingles").select(
        "page", F.posexplode_outer("shingles").alias("at", "h")
    )
    rare = broadcast_if_small(spark, _rarest_shingles(items))
    maybe = materialize(spark, places(docs).join(rare, "h").select("page", "item_id").distinct())
    pages = docs.join(maybe.select("page").distinct(), "page", "left_semi").dropDuplicates(["page"])
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")
    windows = places(pages).join(maybe, "page").join(broadcast_if_small(spark, seeds), ["item_id", "h"])
    windows = windows.select("page", start, "size").distinct()
    windows = materialize(spark, windows.groupBy("page").agg(F.collect_list(F.struct("start", "size")).alias("windows")))

    held = pages.join(windows, "page").withColumn("words", words(F.lower(F.col("text"))))
    cut = lambda w: F.struct(
        w["start"].alias("start"),
        w["size"].alias("size"),
        F.transform(F.slice("words", w["start"] + 1, w["size"]), lambda x: F.xxhash64(x)).alias("hashes"),
    )
    held = held.select("page", F.explode_outer(F.transform("windows", cut)).alias("w")).select("page", "w.*")
    held = materialize(spark, _with_weighted(held.withColumn("print", simhash(F.col("hashes")))).drop("hashes"))

    item_blocks = _by_block(items.select("item_id", "size", "print")).withColumnRenamed("print", "item_print")
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) < BLOCKS
    pairs = _by_block(held.select("page", "start", "size", "print")).join(item_blocks, ["size", "block", "value"])
    pairs = pairs.where(near).select("page", "start", "size", "item_id").distinct()
    both = F.size(F.array_intersect("weighted", "item_weighted"))
    pairs = (
        pairs.join(held, ["page", "start", "size"])
        .join(items.select("item_id", F.col("weighted").alias("item_weighted")), "item_id")
        .select("page", "item_id", "start", "size", both.alias("both"), (F.size("weighted") + F.size("item_weighted")).alias("sum"))
        .where(100 * F.col("both") >= PERCENT * (F.col("sum") - F.col("both")))
    )
    if not short.isEmpty():
        exact = _short_passages(hash_words(docs), short)
        pairs = pairs.union(exact.select("page", "item_id", "start", "size", F.lit(1), F.lit(2)))
    percent = 100 * F.col("both") / (F.col("sum") - F.col("both"))
    best = F.max_by(F.struct("start", "size"), F.struct(percent, -F.col("start"))).alias("best")
    found = materialize(spark, pairs.groupBy("page", "item_id").agg(best, F.max(percent).alias("percent")))
    return docs.select("doc_id", "page").join(found, "page").distinct().select(
        "doc_id", "item_id", F.col("best.start").alias("start_word"), F.col("best.size").alias("n_words"), "percent",
        F.col("page").alias("text_hash"),
    )


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table that documents of the ``documents`` table hold."""
    return find_benchmark_passages(
        spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
