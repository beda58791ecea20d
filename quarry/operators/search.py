"""A word index of the corpus, stored as tables, and text search in it by BM25.

The index is sorted by word, so a search reads only the parts that hold its words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import text_words
from quarry.plans.common import broadcast_if_small, materialize, parts_by_size, with_scalars


def _ends(words: Column) -> Column:
    """The places, from 1, where the runs of equal words of a sorted array end."""
    last = lambda i: F.coalesce(F.get(words, i - 1) != F.get(words, i), F.lit(True))
    return F.filter(F.sequence(F.lit(1), F.size(words)), last)


def write_index(rows: DataFrame, folder: str) -> None:
    """Index corpus ``rows`` (line_id, corpus, text), each line_id once, in a new ``folder``:
    table ``documents`` (line_id, corpus, n_words) holds the rows with a word, table ``words``
    (word, line_id, n, n_words) how often each word occurs in which of them."""
    split = rows.select("line_id", "corpus", text_words(F.col("text")).alias("words"))
    split = split.where(F.size("words") > 0).withColumn("words", F.array_sort("words")).withColumn("ends", _ends(F.col("words")))
    # All words of a line are in its row, so they are counted there and no task gathers any.
    before = lambda place: F.coalesce(F.get("ends", place - 1), F.lit(0))
    count = lambda end, place: F.struct(F.get("words", end - 1).alias("word"), (end - before(place)).cast("long").alias("n"))
    split = split.select("line_id", "corpus", F.size("words").cast("long").alias("n_words"), F.transform("ends", count).alias("counts"))
    split = materialize(rows.sparkSession, split)
    split.select("line_id", "corpus", "n_words").write.parquet(f"{folder}/documents")
    counts = split.select("line_id", "n_words", F.inline("counts")).select("word", "line_id", "n", "n_words")
    # By line too, so that a frequent word is spread over several files.
    parts = parts_by_size(rows.sparkSession, split)
    counts.repartitionByRange(parts, "word", "line_id").sortWithinPartitions("word", "line_id").write.parquet(f"{folder}/words")


def search(spark: SparkSession, folder: str, queries: Sequence[str], k: int) -> DataFrame:
    """For each of the ``queries`` the ``k`` indexed lines that match its words best: query,
    rank, line_id, corpus, score. Words are split as in the corpus, and one that is repeated
    in a query counts once. Ties go to the smaller line_id; a line without any of the words
    is never returned."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    texts = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = texts.select("query", F.explode(F.array_distinct(text_words(F.col("query")))).alias("word"))
    documents = spark.read.parquet(f"{folder}/documents")
    totals = documents.agg(F.count("*").alias("documents"), F.avg("n_words").alias("mean_words"))
    wanted = [row.word for row in asked.select("word").distinct().collect()]  # words of the arguments
    found = spark.read.parquet(f"{folder}/words").where(F.col("word").isin(wanted))
    holding = with_scalars(found.groupBy("word").agg(F.count("*").alias("f")), totals)
    weight = F.log(1 + (F.col("documents") - F.col("f") + 0.5) / (F.col("f") + 0.5)).alias("weight")
    asked = broadcast_if_small(spark, asked.join(holding, "word").select("query", "word", weight, "mean_words"))
    part = F.col("weight") * 2.2 * F.col("n") / (F.col("n") + 0.3 + 0.9 * F.col("n_words") / F.col("mean_words"))
    scores = found.join(asked, "word").groupBy("query", "line_id").agg(F.round(F.sum(part), 6).alias("score"))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "line_id")
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return documents.join(broadcast_if_small(spark, best), "line_id").select("query", "rank", "line_id", "corpus", "score")
