"""Spelling variants: the frequent words that rarer ones are probably slips for.

Two words are near if one inserted, deleted or replaced character makes one the other. To
find all such pairs, the edits of every word are generated, hundreds a word, and looked up
in Bloom filters of the vocabulary, one for each word length. The filters have a bounded
size and travel to all tasks. Only edits that pass are shuffled to a join with the
vocabulary, which removes those that passed by chance. So the result is exact; a vocabulary
too large for its filters only means that more edits pass.

A pair is generated once: from the longer word by deletion, and between words of one length
by replacing a character with a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import mixed
from quarry.plans.common import materialize

#: The characters of a word: a to z, and the accented letters of Latin-1 in either case.
LETTERS = "a-zÀ-ÿ"
#: Code points a word needs, and how often it must occur.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word is a variant of a near one that is so many times as frequent.
RATIO = 5
#: Bits of the filters for each word, and 64-bit blocks of all filters together (32 MB).
BITS_PER_WORD, MOST_BLOCKS = 16, 1 << 22

_CODES = np.array([*range(97, 123), *range(0xC0, 0x100)], np.uint8)


def letter_runs(text: Column, least: int = LEAST_LENGTH) -> Column:
    """The runs of letters of a text that have ``least`` characters or more, with A-Z in
    lower case. A null text has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def vocabulary(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """The distinct words of a column ``word`` that are long and frequent enough: word, n."""
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _keys(place: int) -> np.ndarray:
    """A random number for every character at a place. A word's hash is the exclusive or of
    its characters' numbers, so the hash of an edit follows from the word's."""
    return mixed(np.arange(256 * place + 1, 256 * place + 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the words of each length, and their characters as a matrix."""
    coded = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.array([len(w) for w in coded])
    for n in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == n)
        chars = np.frombuffer(b"".join(coded[i] for i in own), np.uint8).reshape(len(own), n)
        if not np.isin(chars, _CODES).all():
            raise ValueError("words must consist of a-z and the letters from U+00C0 to U+00FF")
        yield own, chars


def _hashes(chars: np.ndarray) -> np.ndarray:
    total = np.zeros(len(chars), np.uint64)
    for place in range(chars.shape[1]):
        total ^= _keys(place)[chars[:, place]]
    return total


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The four bits of its block that a hash sets."""
    found = np.zeros(hashes.shape, np.uint64)
    for shift in (40, 46, 52, 58):
        found |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return found


def _filters(spark: SparkSession, words: DataFrame, most_blocks: int) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each word length."""
    lengths = words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()
    blocks = {r.length: 1 << max(0, (r.n * BITS_PER_WORD // 64 - 1).bit_length()) for r in lengths}
    while sum(blocks.values()) > max(most_blocks, len(blocks)):
        blocks = {k: max(1, n // 2) for k, n in blocks.items()}

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chars in _by_length(batch.column(0)):
                n, hashes = chars.shape[1], _hashes(chars)
                block = (hashes & np.uint64(blocks[n] - 1)).astype(np.int32)
                columns = [pa.array(np.full(len(chars), n, np.int32)), pa.array(block), pa.array(_bits(hashes).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["length", "block", "bits"])

    rows = words.select("word").mapInArrow(set_bits, "length int, block int, bits long")
    table = rows.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (table.column(c).to_numpy() for c in ("length", "block", "bits"))
    found = {k: np.zeros(n, np.uint64) for k, n in blocks.items()}
    for k, shard in found.items():
        own = length == k
        shard[block[own]] = bits[own].view(np.uint64)
    return found


def _passes(hashes: np.ndarray, shard: np.ndarray) -> np.ndarray:
    bits = _bits(hashes)
    return shard[hashes & np.uint64(len(shard) - 1)] & bits == bits


def _edits(chars: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of words of one length that pass their filter: positions of the words, and the
    edits' characters."""
    n = chars.shape[1]
    total = _hashes(chars)
    same, shorter = filters.get(n), filters.get(n - 1)
    before = np.zeros(len(chars), np.uint64)
    after = _hashes(chars[:, 1:])  # the characters that follow, each moved up by one place
    for place in range(n):
        keys, own = _keys(place), chars[:, place]
        if same is not None:
            hashes = (total ^ keys[own])[:, None] ^ keys[_CODES][None, :]
            word, letter = np.nonzero((_CODES[None, :] > own[:, None]) & _passes(hashes, same))
            edits = chars[word]
            edits[:, place] = _CODES[letter]
            yield word, edits
        if shorter is not None:
            new = own != chars[:, place - 1] if place else np.ones(len(chars), bool)  # "aa" loses one "a" in one way
            word = np.flatnonzero(new & _passes(before ^ after, shorter))
            yield word, np.delete(chars[word], place, axis=1)
        before ^= keys[own]
        if place + 1 < n:
            after ^= keys[chars[:, place + 1]]


def near_pairs(spark: SparkSession, words: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """All pairs of near words, in both directions: word, n, near, near_n. ``words`` (word,
    n) must hold each word once."""
    filters = spark.sparkContext.broadcast(_filters(spark, words, most_blocks))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, chars in _by_length(batch.column(0)):
                for word, edits in _edits(chars, filters.value):
                    if len(word):
                        texts = [e.tobytes().decode("latin-1") for e in edits]
                        rows = batch.take(pa.array(own[word]))
                        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts)], ["word", "n", "edit"])

    edits = words.select("word", "n").mapInArrow(probe, "word string, n long, edit string")
    pairs = edits.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    one_way = lambda a, n, b, m: F.struct(
        F.col(a).alias("word"), F.col(n).alias("n"), F.col(b).alias("near"), F.col(m).alias("near_n")
    )
    return pairs.select(F.inline(F.array(one_way("word", "n", "edit", "edit_n"), one_way("edit", "edit_n", "word", "n"))))


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Where following ``forms`` (word, form) ends: word, root. A form is always more
    frequent than its word, so this ends; each round doubles the steps taken."""
    ways = materialize(spark, forms.select("word", F.col("form").alias("root")))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        moved = materialize(spark, moved)
        ways = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return ways


def group_variants(
    spark: SparkSession, words: DataFrame, ratio: int = RATIO, most_blocks: int = MOST_BLOCKS
) -> DataFrame:
    """Each word of a vocabulary (word, n; see ``vocabulary``) with the word it is probably a
    slip for: word, n, n_near (number of near words), form and form_n (the most frequent near
    word, the first in code point order of equally frequent ones, if it is ``ratio`` times as
    frequent; else null) and root (where the forms lead; the word itself without a form).

    Words consist of a-z and the letters from U+00C0 to U+00FF; others fail the job. An empty
    vocabulary gives an empty result; further columns are ignored.
    """
    words = materialize(spark, words.select("word", F.col("n").cast("long").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_pairs(spark, words, most_blocks).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.order") >= ratio * F.col("n")
    near = materialize(
        spark,
        near.select(
            "word", "n_near", F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.order")).alias("form_n")
        ),
    )
    roots = _roots(spark, near.where("form is not null"))
    grouped = words.join(near, "word", "left").join(roots, "word", "left")
    return grouped.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n",
        F.coalesce("root", "word").alias("root"),
    )
