"""Passages of fifty words or more that occur in several documents.

A suffix array of all words would have an entry for every word. A sparse one keeps the
suffixes that start at minimisers: positions whose next eight words have the smallest hash
among thirty neighbours. Which ones these are depends on the words alone, so a repeated
passage keeps the same suffixes in every document.

1. The kept suffixes are brought together by their first words; those without an equal
   neighbour in another text are dropped. Most are.
2. Around the others the match is extended to the left and right: each window of fifty
   words that may belong to it is looked up in turn, which finds where it really ends.

Equal suffixes are never paired with each other: aggregates tell whether a second text has
them. Exact copies of a text are looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import window_hashes, word_hashes
from quarry.plans.common import materialize
from quarry.sources.tables import read_table

#: Words of the shortest passage.
PASSAGE = 50
#: Words hashed to choose suffixes, and neighbours among which the smallest is kept.
GRAM, NEIGHBOURS = 8, 30
#: Words that a passage has after its first kept suffix begins, at least.
AFTER = PASSAGE - NEIGHBOURS + 1


def kept_suffixes(words: np.ndarray) -> np.ndarray:
    """Where the kept suffixes of a text start that a long enough passage can begin with."""
    if len(words) < PASSAGE:
        return np.zeros(0, np.int64)
    near = np.lib.stride_tricks.sliding_window_view(window_hashes(words, GRAM), NEIGHBOURS)
    places = np.unique(near.argmin(axis=1) + np.arange(len(near)))
    return places[places <= len(words) - AFTER]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes = [], []
        for words in word_hashes(batch.column(2)):
            places = kept_suffixes(words)
            keys.append((window_hashes(words, AFTER)[places] if len(places) else places).astype(np.uint64).view(np.int64))
            sizes.append(len(words))
        flat = np.concatenate([*keys, np.zeros(0, np.int64)])
        ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(flat, pa.int64()))],
            ["doc_id", "page", "n", "keys"],
        )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (page, start, window): every window of ``PASSAGE`` words around the suffixes
    with the given numbers."""
    for batch in batches:
        for page, words, numbers in zip(batch.column(0), word_hashes(batch.column(1)), batch.column(2), strict=True):
            near = np.zeros(len(words) - PASSAGE + 1, bool)
            for place in kept_suffixes(words)[np.array(numbers.as_py())]:
                near[max(0, place - NEIGHBOURS + 1) : place + 1] = True
            starts = np.flatnonzero(near)
            windows = window_hashes(words, PASSAGE)[starts].view(np.int64)
            pages = np.full(len(starts), page.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(pages), pa.array(starts), pa.array(windows)], ["page", "start", "window"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each page's repeated windows that touch or overlap."""
    for batch in batches:
        rows = []
        for page, starts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            starts = np.unique(np.array(starts.as_py()))
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > PASSAGE) + 1):
                rows.append((page, int(run[0]), int(run[-1] - run[0]) + PASSAGE))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["page", "start", "length"])


def _in_other_texts(rows: DataFrame, key: str, spark: SparkSession) -> DataFrame:
    """The ``rows`` whose ``key`` also occurs on another page."""
    several = rows.groupBy(key).agg((F.min("page") != F.max("page")).alias("several")).where("several")
    return rows.join(materialize(spark, several.select(key)), key, "left_semi")


def find_repeated_passages(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``PASSAGE`` words or more that other rows of ``docs`` have too: doc_id,
    start_word and n_words. Passages of one document that touch or overlap are one.

    Words are separated by white space and compared exactly. Shorter, empty and null texts
    have none. Rows with equal texts repeat each other as a whole; a null id is reported as
    such. Other columns are not read. An empty table gives an empty one.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    found = materialize(spark, docs.mapInArrow(_suffixes, "doc_id long, page long, n long, keys array<long>"))
    found = found.where(F.col("n") >= PASSAGE)
    own = F.xxhash64("doc_id")
    pages = found.groupBy("page").agg(
        F.count("*").alias("copies"), F.first("n").alias("n"), F.min(own).alias("own"), F.first("keys").alias("keys")
    )
    pages = materialize(spark, pages)
    suffixes = pages.select("page", "own", F.posexplode_outer("keys").alias("number", "key")).where("key is not null")
    shared = _in_other_texts(suffixes, "key", spark).groupBy("page", "own").agg(F.collect_list("number").alias("numbers"))
    texts = docs.withColumn("own", own).join(materialize(spark, shared), ["page", "own"])
    windows = texts.select("page", "text", "numbers").mapInArrow(_windows, "page long, start long, window long")
    windows = _in_other_texts(materialize(spark, windows), "window", spark)
    passages = windows.groupBy("page").agg(F.collect_set("start").alias("starts"))
    passages = passages.mapInArrow(_passages, "page long, start long, length long")
    copied = pages.where("copies > 1").select("page", F.lit(0).cast("long").alias("start"), F.col("n").alias("length"))
    alone = pages.where("copies = 1").select("page")
    passages = materialize(spark, passages.join(alone, "page", "left_semi").union(copied))
    return found.select("doc_id", "page").join(passages, "page").select(
        "doc_id", F.col("start").alias("start_word"), F.col("length").alias("n_words")
    )


def find_repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents of the ``documents`` table share."""
    return find_repeated_passages(spark, read_table(spark, tables_dir, "documents"))
