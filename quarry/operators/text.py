"""Corpus operators: tokenizing, word counts and vocabulary statistics.

Input rows carry a ``text`` column (one cell may hold several file lines) and key
columns such as ``line_id`` and ``corpus``. Words follow ``quarry.functions.text``.
Every row counts, so a re-delivered copy of a line adds its words again.

Counting plans: a word count is an ``explode`` feeding a partial (map-side) hash
aggregate, one exchange by word and a final aggregate. Partial aggregation already
removes the skew of hot words such as "the"; the salted and per-partition variants
reproduce the two-round strategies with the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import line_words, text_lines, text_words, utf16_length, utf16_order_key
from quarry.plans.common import with_scalars


def _cols(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def prepare_corpus(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """The rows kept in memory (and disk) for reuse by several jobs, unchanged; spread
    evenly over ``partitions`` partitions if that is given, else where they are read. The
    caller unpersists the result."""
    if partitions is not None and partitions < 1:
        raise ValueError("partitions must be a positive integer")
    prepared = (rows.repartition(partitions) if partitions else rows).persist(StorageLevel.MEMORY_AND_DISK)
    prepared.count()
    return prepared


def tokenize(rows: DataFrame, keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per word occurrence: ``keys``, line_part (0-based line within the text),
    pos (0-based within that line), word. Null text gives no rows."""
    lines = rows.select(*_cols(keys), F.posexplode(text_lines(F.col("text"))).alias("line_part", "line"))
    return lines.select(
        *_cols(keys),
        F.col("line_part").cast("int").alias("line_part"),
        F.posexplode(line_words(F.col("line"))).alias("pos", "word"),
    ).withColumn("pos", F.col("pos").cast("int"))


def words(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence, with ``keys`` and ``word`` only (no positions)."""
    lines = rows.select(*_cols(keys), F.explode(text_lines(F.col("text"))).alias("line"))
    return lines.select(*_cols(keys), F.explode(line_words(F.col("line"))).alias("word"))


def read_documents(rows: DataFrame, keys: Sequence[str] = ("line_id", "corpus")) -> DataFrame:
    """One row per text line, as a line-oriented reader of the text would return it:
    ``keys``, line_part, document (the line without its break characters)."""
    return rows.select(
        *_cols(keys), F.posexplode(text_lines(F.col("text"))).alias("line_part", "document")
    ).withColumn("line_part", F.col("line_part").cast("int"))


def document_term_counts(rows: DataFrame, key: str = "line_id") -> DataFrame:
    """Occurrences of each word within each document key: ``key``, word, n."""
    return words(rows, [key]).groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(rows: DataFrame) -> DataFrame:
    """Corpus-wide frequency of every word: word, n."""
    return words(rows).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_salted(rows: DataFrame, buckets: int = 8, seed: int = 42, key: str = "line_id") -> DataFrame:
    """Word counts in two rounds: every (document, word) pair goes to one of
    ``buckets`` pseudo-random buckets picked by hashing the seed with the pair; counts
    are summed per (bucket, word) and then per word. The result equals ``word_count``
    for every bucket count and seed."""
    if buckets < 1:
        raise ValueError("buckets must be a positive integer")
    pairs = words(rows, [key]).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col("word")), F.lit(buckets))
    )
    per_bucket = pairs.groupBy("bucket", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_bucket.groupBy("word").agg(F.sum("n").alias("n"))


def word_count_partitioned(rows: DataFrame, partitions: int = 8, key: str = "line_id") -> DataFrame:
    """Word counts in two rounds: every row belongs to one of ``partitions`` parts by the
    hash of its key, words are counted within each part, and the partial counts are
    summed per word. The rows stay where they are read, so the number of parts doesn't
    limit the number of tasks. The result equals ``word_count`` for every number."""
    if partitions < 1:
        raise ValueError("partitions must be a positive integer")
    spread = rows.withColumn("partition", F.pmod(F.xxhash64(key), F.lit(partitions)))
    per_partition = words(spread, ["partition"]).groupBy("partition", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_partition.groupBy("word").agg(F.sum("n").alias("n"))


def word_lengths(word_counts: DataFrame) -> DataFrame:
    """Length in UTF-16 code units of every distinct word: word, word_length."""
    return word_counts.select("word", utf16_length(F.col("word")).alias("word_length"))


def vocabulary_statistics(word_counts: DataFrame) -> DataFrame:
    """One row: n_tokens, vocabulary_size, avg_distinct_word_length (each distinct word
    counted once; null when there are no words)."""
    return word_counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_tokens"),
        F.count(F.lit(1)).alias("vocabulary_size"),
        F.avg(utf16_length(F.col("word"))).alias("avg_distinct_word_length"),
    )


def vocabulary_size(word_counts: DataFrame) -> DataFrame:
    """One row: vocabulary_size, the number of distinct words."""
    return word_counts.agg(F.count(F.lit(1)).alias("vocabulary_size"))


def avg_distinct_word_length(word_counts: DataFrame) -> DataFrame:
    """One row: avg_length, the mean UTF-16 length of the distinct words, each counted
    once whatever its frequency (null when there are none)."""
    return word_counts.agg(F.avg(utf16_length(F.col("word"))).alias("avg_length"))


def text_statistics(rows: DataFrame, word_counts: DataFrame) -> DataFrame:
    """One row: n_rows, n_tokens, vocabulary_size, avg_distinct_word_length."""
    n_rows = rows.agg(F.count(F.lit(1)).alias("n_rows"))
    return with_scalars(n_rows, vocabulary_statistics(word_counts))


def word_count_by_corpus(rows: DataFrame) -> DataFrame:
    """Frequency of every word within each corpus file: corpus, word, n."""
    return words(rows, ["corpus"]).groupBy("corpus", "word").agg(F.count(F.lit(1)).alias("n"))


def corpus_vocabulary(rows: DataFrame) -> DataFrame:
    """Per corpus file: n_rows, n_tokens, vocabulary_size, avg_distinct_word_length."""
    per_rows = rows.groupBy("corpus").agg(F.count(F.lit(1)).alias("n_rows"))
    per_words = (
        word_count_by_corpus(rows)
        .groupBy("corpus")
        .agg(
            F.sum("n").alias("n_tokens"),
            F.count(F.lit(1)).alias("vocabulary_size"),
            F.avg(utf16_length(F.col("word"))).alias("avg_distinct_word_length"),
        )
    )
    joined = per_rows.join(per_words, "corpus", "left")
    return joined.select(
        "corpus",
        "n_rows",
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce("vocabulary_size", F.lit(0)).cast("long").alias("vocabulary_size"),
        "avg_distinct_word_length",
    )


def top_words(word_counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: rank (1-based, no gaps), word, n, share of all
    occurrences. Ties go to the word first in UTF-16 code-unit order. The sort is a
    top-k (each partition keeps k rows), so only k rows meet in one task."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    order = [F.col("n").desc(), utf16_order_key(F.col("word")).asc()]
    top = word_counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    total = word_counts.agg(F.sum("n").alias("total"))
    return with_scalars(ranked, total).select(
        "rank", "word", "n", (F.col("n") / F.col("total")).alias("share")
    )


def word_length_histogram(word_counts: DataFrame) -> DataFrame:
    """Per word length (UTF-16 code units): n_words distinct words, n_occurrences."""
    return word_counts.groupBy(utf16_length(F.col("word")).alias("word_length")).agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("n").alias("n_occurrences")
    )


def document_token_counts(rows: DataFrame) -> DataFrame:
    """Per distinct line_id: corpus, n_copies, n_tokens and n_distinct words of one
    copy. Counts are computed inside each row, so only small columns are shuffled."""
    tokens = text_words(F.col("text"))
    per_row = rows.select(
        "line_id",
        "corpus",
        F.coalesce(F.size(tokens), F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce(F.size(F.array_distinct(tokens)), F.lit(0)).cast("long").alias("n_distinct"),
    )
    return per_row.groupBy("line_id").agg(
        F.min("corpus").alias("corpus"),
        F.count(F.lit(1)).alias("n_copies"),
        F.max("n_tokens").alias("n_tokens"),
        F.max("n_distinct").alias("n_distinct"),
    )


# Word-hash slices whose sketches are built apart and then merged, so that a corpus
# file holding a large share of all rows is sketched by many tasks, not one.
SKETCH_SLICES = 64


def approx_vocabulary_size(rows: DataFrame, lg_config_k: int = 14, slices: int = SKETCH_SLICES) -> DataFrame:
    """Estimated distinct words per corpus file plus one row (corpus null) for all.

    HyperLogLog sketches are built per corpus and word-hash slice (partial sketches
    inside each task, merged per slice), then the ``slices`` sketches of a corpus are
    unioned; the overall estimate is the union of the corpus sketches. A union is the
    register-wise maximum, so slicing changes nothing in the estimate's accuracy while
    it spreads a hot corpus over ``slices`` reducers. The relative standard error is
    about 1.04 / sqrt(2^lg_config_k) (0.8% at 14). Sketch inputs carry a one-character
    prefix because the sketch ignores empty strings and "" is a word. Copies and row
    order cannot change a sketch.
    """
    if slices < 1:
        raise ValueError("slices must be a positive integer")
    # A row without words keeps its corpus file in the result; sketches ignore nulls.
    item = F.concat(F.lit("w"), F.col("word"))
    every = rows.select("corpus", F.explode_outer(text_words(F.col("text"))).alias("word"))
    sliced = every.groupBy("corpus", F.pmod(F.xxhash64("word"), F.lit(slices)).alias("slice")).agg(
        F.hll_sketch_agg(item, lg_config_k).alias("sketch")
    )
    sketches = sliced.groupBy("corpus").agg(F.hll_union_agg("sketch").alias("sketch"))
    per_corpus = sketches.select(
        "corpus", F.hll_sketch_estimate("sketch").cast("long").alias("approx_vocabulary_size")
    )
    overall = sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("long").alias("approx_vocabulary_size")
    ).select(F.lit(None).cast("string").alias("corpus"), "approx_vocabulary_size")
    return per_corpus.unionByName(overall)
