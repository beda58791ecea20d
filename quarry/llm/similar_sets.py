"""Near duplicates by an exact Jaccard join of n-gram sets.

Two documents link when their sets of five-word shingles share 80% of their union. All
links count, so the groups are exact, yet few pairs are ever compared:

1. Equal sets are one set. Each set's shingles are dealt to parts by hash, and each part
   counts in how many sets a shingle occurs. A shingle found once can't be shared, so a set
   with more than a fifth of such shingles links with nothing and leaves.
2. The sets that remain are ordered globally, rarest shingle first. Linked sets share a
   shingle in their first fifths. Following such shared shingles gives clusters of sets
   that may link; no link leads out of a cluster.
3. Each cluster's sets form a trie in which sets that start alike share their overlap
   with the set looked up, and subtrees that can't reach the limit are skipped.

A cluster may hold a large part of all documents. Then its sets are dealt to blocks. First
each block is joined by itself, then one set for each group found; what is connected by now
needs no more comparing. The few sets outside the largest group finally meet every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, with_smallest_ids
from quarry.llm.set_trie import PERCENT, linked_groups
from quarry.llm.shingles import mixed, window_hashes, word_hashes
from quarry.plans.common import materialize
from quarry.sources.tables import read_table

SHINGLE = 5
#: Sets in a block of a large cluster.
BLOCK_SETS = 1000
#: Shingles packed at once, and those that a task counts on average.
PACKED_SHINGLES, PART_SHINGLES = 2_000_000, 2_000_000

#: A set in a part: its name, its size, and how many of its shingles are there.
_HELD = np.dtype([("name", "<i8"), ("n", "<i4"), ("count", "<i4")])
_CODE_BYTES = 6
_LOW = np.uint64(2 ** (8 * _CODE_BYTES) - 1)


def _sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Each text's sorted set of shingle hashes, and a hash of the whole set."""
    for words in word_hashes(texts, lower=True):
        shingles = np.unique(window_hashes(words, SHINGLE))
        name = mixed(shingles + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(shingles))
        yield shingles, int(name.astype(np.int64))


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that lie one after the other in ``data``."""
    return pa.Array.from_buffers(
        pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.tobytes())]
    )


def _set_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(name, len(shingles)) for shingles, name in _sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([x for x, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())],
            ["doc_id", "name", "n"],
        )


def _six_bytes(codes: np.ndarray) -> np.ndarray:
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES]


def _packed(sets: list[tuple[np.ndarray, int]], parts: int) -> pa.RecordBatch:
    """One row (part, sets, codes) for each part: the sets with shingles in it, and these
    shingles as 6-byte hashes, one set after the other."""
    sizes = np.array([len(shingles) for shingles, _ in sets])
    flat = np.concatenate([shingles for shingles, _ in sets])
    part = (flat % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part, owner = part[order], np.repeat(np.arange(len(sets)), sizes)[order]
    first = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    held = np.zeros(len(first), _HELD)
    held["name"] = np.array([name for _, name in sets])[owner[first]]
    held["n"], held["count"] = sizes[owner[first]], np.diff(first, append=len(part))
    rows = np.flatnonzero(np.diff(part[first], prepend=-1))
    codes = _six_bytes(flat[order] // np.uint64(parts) & _LOW)
    columns = [
        pa.array(part[first[rows]]),
        _binary(held, _HELD.itemsize * np.append(rows, len(first))),
        _binary(codes, _CODE_BYTES * np.append(first[rows], len(part))),
    ]
    return pa.RecordBatch.from_arrays(columns, ["part", "sets", "codes"])


def _dealt(parts: int):
    """Deal the shingles of all sets to parts. Many sets share a row, so that a row stays
    long when a set has few shingles in each part."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, total = [], 0
        for batch in batches:
            for shingles, name in _sets(batch.column(0)):
                if len(shingles):
                    sets.append((shingles, name))
                    total += len(shingles)
                if total >= PACKED_SHINGLES:
                    yield _packed(sets, parts)
                    sets, total = [], 0
        if sets:
            yield _packed(sets, parts)

    return deal


def _unpacked(batches: Iterator[pa.RecordBatch], values: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rows of a task: the number of each row's part, how many sets it lists, all sets
    listed, and the bytes of their ``values``."""
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, _HELD), np.zeros(0, np.uint8)
    table = pa.Table.from_batches(rows)
    sets = [np.frombuffer(x.as_buffer(), _HELD) for x in table.column("sets")]
    data = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table.column(values)])
    return table.column("part").to_numpy(), np.array([len(x) for x in sets]), np.concatenate(sets), data


def _shared(parts: int):
    """Of the shingles in a part, those that occur in several sets, as rows (part, sets,
    tokens). All tokens of a set go to one new part. A token is 8 bytes, its number of sets
    above its hash, so tokens sort by frequency."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, listed, held, data = _unpacked(batches, "codes")
        if not len(held):
            return
        # The part belongs to a shingle's identity; a task may get several parts.
        part = np.repeat(part, listed).astype(np.uint64)
        once = np.zeros(len(held), bool)  # equal sets count once
        once[np.unique(mixed(held["name"].astype(np.uint64) + part), return_index=True)[1]] = True
        chosen = np.repeat(once, held["count"])
        wide = np.zeros((int(chosen.sum()), 8), np.uint8)
        wide[:, :_CODE_BYTES] = data.reshape(-1, _CODE_BYTES)[chosen]
        held, part = held[once], part[once]
        codes = mixed(wide.view("<u8").ravel() ^ (np.repeat(part, held["count"]) << np.uint64(48))) & _LOW
        _, places, counts = np.unique(codes, return_inverse=True, return_counts=True)
        counts = counts[places]
        keep = counts > 1
        tokens = ((np.minimum(counts, 65_535).astype(np.uint64) << np.uint64(48)) | codes)[keep]
        held["count"] = np.add.reduceat(keep, np.cumsum(held["count"]) - held["count"], dtype=np.int64)
        held = held[held["count"] > 0]
        if not len(held):
            return
        home = (held["name"].astype(np.uint64) % np.uint64(parts)).astype(np.int32)
        tokens = tokens[np.argsort(np.repeat(home, held["count"]), kind="stable")]
        order = np.argsort(home, kind="stable")
        home, held = home[order], held[order]
        rows = np.flatnonzero(np.diff(home, prepend=-1))
        ends = np.cumsum(held["count"], dtype=np.int64)
        columns = [
            pa.array(home[rows]),
            _binary(held, _HELD.itemsize * np.append(rows, len(held))),
            _binary(tokens.astype("<u8"), 8 * np.append((ends - held["count"])[rows], len(tokens))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["part", "sets", "tokens"])

    return share


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each set's tokens in global order, and find its prefix: the tokens of which
    every similar set shares one. Tokens found in one set only come first in the order and
    are left out, so they shorten the prefix. Sets with too many of those leave."""
    _, _, held, data = _unpacked(batches, "tokens")
    names, first, owner = np.unique(held["name"], return_index=True, return_inverse=True)
    n = held["n"][first].astype(np.int64)
    lengths = np.bincount(owner, held["count"], len(names)).astype(np.int64)
    least = -(-PERCENT * n // 100)
    stays = lengths >= least
    owner = np.repeat(owner, held["count"])
    tokens = data.view("<u8")[stays[owner]]
    tokens = tokens[np.lexsort((tokens, owner[stays[owner]]))]
    names, n, lengths, least = names[stays], n[stays], lengths[stays], least[stays]
    ends = np.cumsum([0, *lengths])
    place = np.arange(len(tokens)) - np.repeat(ends[:-1], lengths)
    prefix = lengths - least + 1
    prefixes = tokens[place < np.repeat(prefix, lengths)].astype(np.int64)
    columns = [
        pa.array(names),
        pa.array(n),
        _binary(tokens, 8 * ends),
        pa.ListArray.from_arrays(pa.array(np.cumsum([0, *prefix]), pa.int32()), pa.array(prefixes)),
    ]
    yield from pa.Table.from_arrays(columns, ["name", "n", "tokens", "prefix"]).to_batches(max_chunksize=10_000)


def _joined(table: pa.Table) -> pa.Table:
    """Links within one group of sets (columns name, n, tokens, label)."""
    names, first = np.unique(table.column("name").to_numpy(), return_index=True)
    table = table.take(pa.array(first))
    sets = [np.frombuffer(x.as_buffer(), "<u8") for x in table.column("tokens")]
    links = linked_groups(sets, table.column("n").to_numpy(), table.column("label").to_numpy())
    a, b = (names[[x[i] for x in links]] if links else np.zeros(0, np.int64) for i in (0, 1))
    return pa.table({"a": a, "b": b})


def join_clusters(
    spark: SparkSession, sets: DataFrame, clusters: DataFrame, block_sets: int = BLOCK_SETS, joined=_joined
) -> DataFrame:
    """Components of the similar sets: node and root. ``sets``: name, n, tokens;
    ``clusters``: node and root, within which all links lie. ``joined`` finds the links
    (a, b) within a few sets, an Arrow table of name, n, tokens and label."""
    placed = clusters.select(F.col("root").alias("cluster"), F.col("node").alias("name"), F.col("node").alias("label"))
    sizes = placed.groupBy("cluster").agg(F.ceil(F.count("*") / block_sets).alias("blocks"))
    placed = materialize(spark, placed.join(sizes, "cluster"))
    block = F.pmod(F.xxhash64("name"), F.col("blocks")).alias("block")
    schema = "a long, b long"
    join_groups = lambda rows, *keys: (
        rows.join(sets, "name").groupBy("cluster", *keys).applyInArrow(joined, schema)
    )
    links = materialize(spark, join_groups(placed.withColumn("block", block), "block"))
    roots = connected_components(spark, links)
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return roots

    def labelled() -> DataFrame:
        label = F.coalesce("root", "name").alias("label")
        named = large.drop("label").join(roots, F.col("name") == F.col("node"), "left")
        return materialize(spark, named.select("cluster", "name", "blocks", label))

    # One set for each group found in a block.
    now = labelled()
    few = now.groupBy("cluster", "label").agg(F.min("name").alias("name"), F.first("blocks").alias("blocks"))
    links = materialize(spark, links.union(join_groups(few.withColumn("block", block), "block")))
    roots = connected_components(spark, links)
    # All sets outside the largest group, with every block.
    now = labelled()
    groups = now.groupBy("cluster", "label").agg(F.count("*").alias("members"))
    largest = groups.groupBy("cluster").agg(F.max_by("label", F.struct("members", "label")).alias("core"))
    now = materialize(spark, now.join(largest, "cluster"))
    rest = now.where("label != core")
    chunks = rest.groupBy("cluster").agg(F.ceil(F.count("*") / block_sets).alias("chunks"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    chunk = F.pmod(F.xxhash64("name", F.lit(1)), F.col("chunks")).alias("chunk")
    columns = ["cluster", "name", "label", "block", "chunk"]
    outside = rest.join(chunks, "cluster").withColumn("block", every("blocks")).withColumn("chunk", chunk)
    inside = now.join(chunks, "cluster").withColumn("block", block).withColumn("chunk", every("chunks"))
    last = join_groups(outside.select(columns).union(inside.select(columns)), "block", "chunk")
    return connected_components(spark, materialize(spark, links.union(last)))


def link_near_duplicates(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_sets: int = BLOCK_SETS
) -> DataFrame:
    """For every row of ``docs``: its id as doc_id, n_shingles (size of its set) and
    component_id, the smallest id that links lead to, its own included.

    Words are separated by white space, with A-Z as a-z. A text with fewer than five words
    has one shingle, all of them; null, empty and blank texts have none and link with
    nothing. Rows with equal texts are linked, also under one id; a null id takes part but
    is never the smallest. Other columns are not read. An empty table gives an empty one.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = materialize(spark, docs.mapInArrow(_set_names, "doc_id long, name long, n long"))
    shingles = named.agg(F.sum("n")).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-shingles // PART_SHINGLES))
    dealt = docs.select("text").mapInArrow(_dealt(parts), "part int, sets binary, codes binary")
    shared = dealt.repartitionById(parts, F.col("part")).mapInArrow(_shared(parts), "part int, sets binary, tokens binary")
    ordered = shared.repartitionById(parts, F.col("part")).mapInArrow(
        _ordered, "name long, n long, tokens binary, prefix array<long>"
    )
    sets = materialize(spark, ordered)
    places = sets.select("name", F.explode_outer("prefix").alias("token"))
    first = places.groupBy("token").agg(F.min("name").alias("first"), F.max("name").alias("last")).where("first != last")
    near = places.join(materialize(spark, first), "token").where("name != first")
    clusters = connected_components(spark, near.select(F.col("name").alias("a"), F.col("first").alias("b")))
    roots = join_clusters(spark, sets.select("name", "n", "tokens"), clusters, block_sets)
    return with_smallest_ids(spark, named, roots)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return link_near_duplicates(spark, read_table(spark, tables_dir, "documents"))
