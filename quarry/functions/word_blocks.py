"""Word vectors of files in blocks of words.

A block holds some of the corpus's words with all files that use them, a file's words and
their weights being two arrays in one row. Words are numbered within their block, so a task
that has a block works on numbers only, and can tell the centers' weights of these words from
the rows of the centers' files.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Shipped to the Python workers by value, as in quarry.functions.vectors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCORES = "block int, corpus string, words array<int>, scores array<double>, squares double"
BLOCK_SUMS = "corpus string, apart array<double>, shared array<double>"


def _numbered(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The place of each value among the distinct ones, and those."""
    whole = pa.concat_arrays([c.cast(pa.large_string()) for c in column.chunks])  # may exceed 2 GB
    coded = whole.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def scores_of_block(files: int) -> Callable[[pa.Table], pa.Table]:
    """A function for ``applyInArrow`` over all counts of a block's words (block, corpus, word,
    n) that scores each n * ln(files / files with the word): a row per file with the words that
    score above 0, and the sum of their squares (columns ``BLOCK_SCORES``)."""

    def score(counts: pa.Table) -> pa.Table:
        words, _ = _numbered(counts["word"])
        owners, names = _numbered(counts["corpus"])
        # Equal numbers have an exact logarithm of 0.
        scores = counts["n"].to_numpy() * np.log(files / np.bincount(words))[words]
        kept = np.flatnonzero(scores > 0)
        kept = kept[np.argsort(owners[kept], kind="stable")]
        words, owners, scores = words[kept], owners[kept], scores[kept]
        ends = np.searchsorted(owners, np.arange(len(names) + 1))
        block = pa.array(np.full(len(names), counts["block"][0].as_py(), np.int32))
        squares = pa.array(np.bincount(owners, scores * scores, minlength=len(names)))
        columns = [block, names.cast(pa.string()), _lists(words.astype(np.int32), ends), _lists(scores, ends), squares]
        return pa.Table.from_arrays(columns, ["block", "corpus", "words", "scores", "squares"])

    return score


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row of each list element, and the elements; a null list has none."""
    lengths = [c.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for c in column.chunks]
    rows = np.repeat(np.arange(len(column)), np.concatenate(lengths))
    return rows, np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])


def squares_of_block(sizes: Sequence[int]) -> Callable[[pa.Table], pa.Table]:
    """A function for ``applyInArrow`` over the files of a block (corpus, length, words, scores
    and clusters, the numbers of the centers that a file belongs to). Center i is the mean of
    its ``sizes[i]`` files. For every file and center it adds up, over the file's words, the
    squared differences (apart) and the center's squares (shared); a row without a file has
    the squares of all words of the centers as shared (columns ``BLOCK_SUMS``)."""

    def measure(rows: pa.Table) -> pa.Table:
        owners, scores = _flat(rows["scores"])
        _, words = _flat(rows["words"])
        members, clusters = _flat(rows["clusters"])
        x = scores / rows["length"].to_numpy()[owners]
        files, n_words = rows.num_rows, int(words.max(initial=-1)) + 1
        apart, shared = np.zeros((files + 1, len(sizes))), np.zeros((files + 1, len(sizes)))
        for i, size in enumerate(sizes):
            own = np.zeros(files, bool)
            own[members[clusters == i]] = True
            if not own.any():  # the center has none of these words
                apart[:files, i] = np.bincount(owners, x * x, minlength=files)
                continue
            of_center = np.flatnonzero(own[owners])
            center = np.bincount(words[of_center], x[of_center], minlength=n_words) / size
            at_words = center[words]
            apart[:files, i] = np.bincount(owners, (x - at_words) ** 2, minlength=files)
            shared[:files, i] = np.bincount(owners, at_words * at_words, minlength=files)
            shared[files, i] = center @ center
        ends = np.arange(files + 2) * len(sizes)
        names = pa.chunked_array([*rows["corpus"].chunks, pa.nulls(1, rows["corpus"].type)])
        return pa.table([names, _lists(apart.ravel(), ends), _lists(shared.ravel(), ends)], ["corpus", "apart", "shared"])

    return measure
