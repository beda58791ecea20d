"""Near duplicates found by min-max hashing and confirmed on their full sets.

A document is the set of its two-word shingles. Random permutations of all shingles are
hashed once each, and a set keeps both the smallest and the largest value it has under each
permutation. Either agrees between two sets as often as their Jaccard similarity tells. So a
permutation gives two values for one evaluation, and since the two agree less often together
than two independent ones would, the estimate varies less.

Eight smallest, or eight largest, values of one group of permutations make a band. Sets that
share any of the 64 bands are candidates: at a similarity of 80% all but one pair in 100,000,
at 50% one in five, at 30% one in 200. Candidates form clusters, and within a cluster sets are
compared in full. So no link between dissimilar sets survives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, with_smallest_ids
from quarry.llm.shingles import mixed, window_hashes, word_hashes
from quarry.llm.similar_sets import join_clusters
from quarry.plans.common import broadcast_if_small, materialize
from quarry.sources.tables import read_table

SHINGLE, PERCENT = 2, 80
#: Permutations that make a pair of bands, and pairs of bands.
ROWS, GROUPS = 8, 32
#: Shingles of several sets hashed at once.
CHUNK = 100_000

_FACTORS = np.random.default_rng(12).integers(0, 2**63, ROWS * GROUPS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted set of shingle hashes."""
    for words in word_hashes(texts, lower=True):
        yield np.unique(window_hashes(words, SHINGLE))


def _name(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    total = mixed(shingles + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(total.astype(np.int64))


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys for each of the sets, none of which may be empty."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    keys = np.zeros((len(sets), 2 * GROUPS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        values = flat * factor
        for side, extreme in enumerate((np.minimum, np.maximum)):
            band = keys[:, 2 * (i // ROWS) + side]
            band[:] = mixed(band + extreme.reduceat(values, starts) + np.uint64(i + 1))
    return mixed(keys + np.arange(2 * GROUPS, dtype=np.uint64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, hash, text) to (doc_id, hash, name, n, keys)."""
    for batch in batches:
        held, total, at = [], 0, 0
        for i, shingles in enumerate(_sets(batch.column(2)), 1):
            held.append(shingles)
            total += len(shingles)
            if total < CHUNK and i < batch.num_rows:
                continue
            lengths = np.array([len(s) for s in held])
            keys = np.zeros((len(held), 2 * GROUPS), np.uint64)
            if total:
                keys[lengths > 0] = band_keys([s for s in held if len(s)])
            ends = 2 * GROUPS * np.cumsum([0, *(lengths > 0)])
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), keys[lengths > 0].ravel().view(np.int64))
            names = pa.array([_name(s) for s in held], pa.int64())
            rows = batch.slice(at, len(held))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), names, pa.array(lengths, pa.int64()), lists],
                ["doc_id", "hash", "name", "n", "keys"],
            )
            held, total, at = [], 0, i


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shingles in _sets(batch.column(0)):
            columns = [pa.array([_name(shingles)]), pa.array([len(shingles)]), pa.array([shingles.tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["name", "n", "tokens"])


def confirmed_links(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect all similar sets of a table (name, n, tokens, label), as few
    as possible. Sets with equal labels are known to be connected. A set is compared with all
    those not yet reached at once."""
    names, first = np.unique(table.column("name").to_numpy(), return_index=True)
    table = table.take(pa.array(first))
    sizes = table.column("n").to_numpy()
    flat = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint64)
    _, flat = np.unique(flat, return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    labels = np.unique(table.column("label").to_numpy(), return_inverse=True)[1]
    alike = np.split(np.argsort(labels, kind="stable"), np.cumsum(np.bincount(labels))[:-1])
    member = np.zeros(flat.max(initial=0) + 1, np.int32)
    open_, links = np.ones(len(names), bool), []
    inside, inner, inner_starts = np.arange(len(names)), flat, starts
    while open_.any():
        queue = list(alike[labels[int(np.argmax(open_))]])
        open_[queue] = False
        while queue and open_.any():
            one = queue.pop()
            left = np.flatnonzero(open_)
            if 2 * len(left) < len(inside):  # most of the sets compared are reached
                inside = left
                inner = np.concatenate([flat[starts[i] : starts[i] + sizes[i]] for i in inside])
                inner_starts = np.cumsum(sizes[inside]) - sizes[inside]
            own = flat[starts[one] : starts[one] + sizes[one]]
            member[own] = 1
            both = np.add.reduceat(member[inner], inner_starts)
            member[own] = 0
            near = 100 * both >= PERCENT * (sizes[one] + sizes[inside] - both)
            for other in inside[near].tolist():
                if open_[other]:
                    links.append((names[one], names[other]))
                    group = alike[labels[other]]
                    open_[group] = False
                    queue += list(group)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def find_near_duplicates(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_sets: int = 1000
) -> DataFrame:
    """For every row of ``docs``: its id as doc_id, n_shingles (size of its set), component_id
    (the smallest id that links lead to, its own included) and kept (it has that id).

    Words are separated by white space, with A-Z as a-z. A text of one word has one shingle,
    that word; null, empty and blank texts have none and link with nothing. Rows with equal
    texts are linked, also under one id, which are then kept or not together. A null id takes
    part but is never the smallest; ``kept`` is null where no row of the group has an id.
    Other columns are not read. An empty table gives an empty one.
    """
    row = F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("hash"), F.col(text).alias("text")
    docs = docs.select(*row)
    named = materialize(
        spark, docs.mapInArrow(_signatures, "doc_id long, hash long, name long, n long, keys array<long>")
    )
    places = named.select("name", "keys").dropDuplicates(["name"]).select("name", F.explode("keys").alias("key"))
    places = materialize(spark, places)
    shared = places.groupBy("key").agg(F.min("name").alias("first"), F.max("name").alias("last")).where("first != last")
    near = places.join(materialize(spark, shared.drop("last")), "key").where("name != first")
    clusters = connected_components(spark, near.select(F.col("name").alias("a"), F.col("first").alias("b")))

    # The text of one row of each set in a cluster.
    chosen = named.groupBy("name").agg(F.min(F.struct("hash", F.coalesce("doc_id", F.lit(0)).alias("id"))).alias("row"))
    chosen = chosen.join(clusters, F.col("name") == F.col("node"), "left_semi").select("row.hash", "row.id")
    one = docs.withColumn("id", F.coalesce("doc_id", F.lit(0))).join(broadcast_if_small(spark, chosen), ["hash", "id"], "left_semi")
    sets = one.select("text").mapInArrow(_full_sets, "name long, n long, tokens binary").dropDuplicates(["name"])
    roots = join_clusters(spark, materialize(spark, sets), clusters, block_sets, confirmed_links)
    found = with_smallest_ids(spark, named.select("doc_id", "name", "n"), roots)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, and which document stays."""
    return find_near_duplicates(spark, read_table(spark, tables_dir, "documents"))
