"""Vector functions for nearest-neighbour search: Arrow-batched, with the distances of
``quarry.functions.vectors``.

A matrix product estimates many squared distances at once, with a known bound on its rounding
error. Only pairs that may be near enough by it get their exact distance.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.vectors import _distances, _estimates, _nearest

# Shipped to the Python workers by value, like the functions of ``quarry.functions.vectors``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Estimates held at a time.
DISTANCES_AT_ONCE = 2_000_000

_NEAR = pa.list_(pa.struct([("distance", pa.float64()), ("id", pa.int64())]))


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table.column(name).chunks)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _first(k: int, row: np.ndarray, ids: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Places of the ``k`` nearest entries of each row, row by row, ties to the smaller id."""
    order = np.lexsort((ids, distance, row))
    ordered = row[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def cell_of(pivots: np.ndarray) -> Callable[[Column], Column]:
    """A column function giving struct ``(cell, away)``: the number of the nearest pivot, ties to
    the smaller, and the distance to it."""

    @F.arrow_udf("struct<cell:int, away:double>")
    def nearest(features: pa.Array) -> pa.Array:
        cells, away = _nearest(_matrix(features), pivots)
        return pa.StructArray.from_arrays([pa.array(cells.astype(np.int32)), pa.array(away)], ["cell", "away"])

    return nearest


def regions_of(pivots: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The region of each cell: neighbouring cells with at most ``size`` vectors together, or a
    single cell. Halves a group of cells across its widest coordinate until it is small enough."""
    regions, groups, done = np.zeros(len(pivots), np.int32), [np.arange(len(pivots))], 0
    while groups:
        cells = groups.pop()
        if len(cells) == 1 or counts[cells].sum() <= size:
            regions[cells], done = done, done + 1
            continue
        spread = pivots[cells]
        cells = cells[np.argsort(spread[:, np.argmax(spread.max(axis=0) / 2 - spread.min(axis=0) / 2)], kind="stable")]
        sums = np.cumsum(counts[cells])
        half = min(max(1, int(np.searchsorted(sums, sums[-1] / 2))), len(cells) - 1)
        groups += [cells[:half], cells[half:]]
    return regions


class Cells:
    """Cell i holds the ``counts[i]`` vectors nearest to ``pivots[i]``, at most ``radii[i]`` from it."""

    def __init__(self, pivots: np.ndarray, counts: np.ndarray, radii: np.ndarray):
        self.pivots, self.counts, self.radii = pivots, counts, radii

    def least_distances(self, vectors: np.ndarray, homes: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """vectors x cells: no vector of the cell is nearer than this, because of the cell's radius
        or because it lies beyond the middle between the pivots of both cells."""
        near, blur = _estimates(vectors, self.pivots[cells])
        own = _distances(vectors, np.arange(len(vectors)), self.pivots, homes)
        kinds, kind = np.unique(homes, return_inverse=True)
        between, off = _estimates(self.pivots[kinds], self.pivots[cells])
        radii, blur = self.radii[cells], blur[:, None]
        with np.errstate(all="ignore"):
            between = np.sqrt(np.maximum(between, 0) + off[:, None])[kind]
            rounding = 4 * blur + 1e-15 * (vectors.shape[1] + 8) * (radii * radii + (own * own)[:, None])
            beyond = (near - (own * own)[:, None] - rounding) / (2 * between)
            return np.fmax(np.sqrt(np.maximum(near - blur, 0)) - radii * (1 + 1e-9), beyond * (1 - 1e-9))

    def enough(self, vector: np.ndarray, k: int) -> float:
        """A distance within which ``vector`` has ``k`` others for certain, infinite if there are fewer."""
        ends = _distances(vector[None], np.zeros(len(self.pivots), int), self.pivots, np.arange(len(self.pivots))) + self.radii
        order = np.argsort(ends)
        last = np.searchsorted(np.cumsum(self.counts[order]), k + 1)
        return ends[order[last]] * (1 + 1e-9) if last < len(order) else np.inf

    def search(self, queries: pa.Table, others: pa.Table, reach: np.ndarray, k: int) -> pa.Array:
        """For each of ``queries`` (point_id, features, cell) the ids and distances of up to ``k``
        nearest points within ``reach`` that ``others`` (the same and ids, sorted by cell) stand for."""
        ids, vectors, homes = _column(queries, "point_id").to_numpy(), _matrix(_column(queries, "features")), _column(queries, "cell").to_numpy()
        other_ids, others_at, members = _column(others, "point_id").to_numpy(), _matrix(_column(others, "features")), _column(others, "ids")
        cells, starts = np.unique(_column(others, "cell").to_numpy(), return_index=True)
        ends, parts = np.append(starts[1:], len(other_ids)), []
        with np.errstate(over="ignore"):
            limit = reach * reach * (1 + 1e-12)
        step = max(1, DISTANCES_AT_ONCE // len(cells))
        for at in range(0, len(ids), step):
            least = self.least_distances(vectors[at:at + step], homes[at:at + step], cells)
            held, best = 0, [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for i, (start, end) in enumerate(zip(starts, ends)):
                looking = np.flatnonzero(~(least[:, i] > reach[at:at + step])) + at
                some = max(1, DISTANCES_AT_ONCE // (end - start))
                for rows in (looking[j:j + some] for j in range(0, len(looking), some)):
                    near, blur = _estimates(vectors[rows], others_at[start:end])
                    row, other = np.nonzero(~(near > (limit[rows] + blur)[:, None]))
                    row, other = rows[row], other + start
                    differ = ids[row] != other_ids[other]
                    row, other = row[differ], other[differ]
                    best.append((row, other, _distances(vectors, row, others_at, other)))
                    held += len(row)
                    if held > DISTANCES_AT_ONCE:
                        best = [self._nearest(best, other_ids, k)]
                        held = 0
            parts.append(self._nearest(best, other_ids, k))
        row, other, distance = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
        shared = members.take(pa.array(other))
        copies = pc.list_value_length(shared).to_numpy(zero_copy_only=False)
        row, distance, found = np.repeat(row, copies), np.repeat(distance, copies), shared.flatten().to_numpy()
        kept = _first(k, row, found, distance)
        offsets = np.append(0, np.cumsum(np.bincount(row[kept], minlength=len(ids)))).astype(np.int32)
        near = pa.StructArray.from_arrays([pa.array(distance[kept], pa.float64()), pa.array(found[kept], pa.int64())], ["distance", "id"])
        return pa.ListArray.from_arrays(pa.array(offsets), near).cast(_NEAR)

    @staticmethod
    def _nearest(parts, other_ids: np.ndarray, k: int):
        row, other, distance = (np.concatenate(x) for x in zip(*parts))
        kept = _first(k, row, other_ids[other], distance)
        return row[kept], other[kept], distance[kept]


def _reach(vectors: np.ndarray, cells: np.ndarray, k: int) -> np.ndarray:
    """A distance within which each vector has ``k`` others: of its own cell, or of all
    ``vectors`` (sorted by cell) if that is too small. Infinite if there are fewer."""
    reach = np.full(len(vectors), np.inf)

    def look(rows: np.ndarray, others: np.ndarray) -> None:
        step = max(1, DISTANCES_AT_ONCE // len(others))
        for part in (rows[at:at + step] for at in range(0, len(rows), step)):
            near, blur = _estimates(vectors[part], others)
            last = np.partition(near, k, axis=1)[:, k]  # the vector itself is one of them
            reach[part] = np.where(np.isfinite(last), np.sqrt(np.maximum(last, 0) + 2 * blur), np.inf)

    starts = np.unique(cells, return_index=True)[1]
    for start, end in zip(starts, np.append(starts[1:], len(cells))):
        if end - start > k:
            look(np.arange(start, end), vectors[start:end])
    if len(vectors) > k:
        look(np.flatnonzero(np.isinf(reach)), vectors)
    return reach


NEAR = "near array<struct<distance:double, id:long>>"
HOME = f"point_id long, features array<double>, ids array<long>, cell int, region int, part int, {NEAR}, reach double, visits array<int>"


def nearest_at_home(cells: Cells, regions: np.ndarray, parts: np.ndarray, k: int) -> Callable[[pa.Table], pa.Table]:
    """A function for ``applyInArrow`` over one part of a region (point_id, features, ids, cell,
    region, part) that adds (columns ``HOME``) the up to ``k`` nearest points of other vectors in
    it, how far the k-th of all can be, and the regions that may hold nearer ones. ``parts`` tells
    in how many parts each region comes. A vector that more than k points share looks for none."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell").combine_chunks()
        asks = pc.less_equal(pc.list_value_length(table.column("ids")), k)
        asking, resting = table.filter(asks), table.filter(pc.invert(asks))
        none = lambda kind: pa.array([[]] * len(resting), kind)
        resting = resting.append_column("near", none(_NEAR)).append_column("reach", pa.array(np.zeros(len(resting))))
        resting = resting.append_column("visits", none(pa.list_(pa.int32())))
        if not len(asking):
            return resting
        vectors, homes = _matrix(_column(asking, "features")), _column(asking, "cell").to_numpy()
        reach = _reach(_matrix(_column(table, "features")), _column(table, "cell").to_numpy(), k)
        near = cells.search(asking, table, reach[asks.to_numpy()], k)
        sizes = pc.list_value_length(near).to_numpy(zero_copy_only=False)
        reach = np.full(len(asking), np.inf)
        full = sizes == k
        reach[full] = near.flatten().field("distance").to_numpy()[np.cumsum(sizes)[full] - 1]
        for i in np.flatnonzero(np.isinf(reach)):
            reach[i] = cells.enough(vectors[i], k)
        own, n = int(table.column("region")[0].as_py()), len(parts)
        step, visits = max(1, DISTANCES_AT_ONCE // len(regions)), []
        for at in range(0, len(vectors), step):
            least = cells.least_distances(vectors[at:at + step], homes[at:at + step], np.arange(len(regions)))
            row, cell = np.nonzero(~(least > reach[at:at + step, None]) & (cells.counts > 0))
            visits.append(np.unique((row + at) * n + regions[cell]))
        visits = np.concatenate(visits)
        if parts[own] == 1:
            visits = visits[visits % n != own]
        offsets = np.append(0, np.cumsum(np.bincount(visits // n, minlength=len(vectors)))).astype(np.int32)
        asking = asking.append_column("near", near).append_column("reach", pa.array(reach))
        asking = asking.append_column("visits", pa.ListArray.from_arrays(pa.array(offsets), pa.array((visits % n).astype(np.int32))))
        return pa.concat_tables([asking, resting])

    return search



def nearest_of_visited(cells: Cells, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function for ``cogroup().applyInArrow`` over vectors that look into a part of a region
    (query_id, query, home, reach) and those it holds (point_id, features, ids, cell): for each of
    the first the up to ``k`` nearest points of the second within reach (point_id and ``NEAR``)."""

    def search(queries: pa.Table, others: pa.Table) -> pa.Table:
        schema = pa.schema([("point_id", pa.int64()), ("near", _NEAR)])
        if not len(queries) or not len(others):
            return schema.empty_table()
        reach = _column(queries, "reach").to_numpy()
        queries = queries.select(["query_id", "query", "home"]).rename_columns(["point_id", "features", "cell"])
        near = cells.search(queries, others.sort_by("cell").combine_chunks(), reach, k)
        return pa.Table.from_arrays([_column(queries, "point_id"), near], schema=schema)

    return search
