"""Vector expressions on ``array<double>`` columns.

Distances to a handful of centers are built-in expressions. Distances from every
point to all k centers of a set, the hot loop of clustering, run as Arrow-batched
functions: numpy computes a batch of points against all centers at once, which is
several times faster than Spark's interpreted higher-order functions. Both add the
squared coordinate differences in dimension order, so they give identical numbers.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The distance functions are shipped to the Python workers by value, so the workers
# need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared coordinate differences, added left to right."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda s, t: s + t,
    )


def distance(a: Column, b: Column) -> Column:
    """Plain (not squared) Euclidean distance of two equally long vectors."""
    return F.sqrt(squared_distance(a, b))


def all_finite(v: Column) -> Column:
    """True when no coordinate is NaN or infinite."""
    return F.forall(v, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


# Estimated distances, and pairs with exact distances, held at a time.
ESTIMATES_AT_ONCE, PAIRS_AT_ONCE = 500_000, 20_000


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """points x centers squared distances, each adding the squared coordinate
    differences in dimension order, exactly as ``squared_distance`` does."""
    acc = np.zeros((points.shape[0], centers.shape[0]))
    for j in range(points.shape[1]):
        diff = points[:, j, None] - centers[None, :, j]
        acc += diff * diff
    return acc


def _usable(features: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Mask of the rows holding a vector of ``dim`` finite coordinates, and those
    vectors as a matrix, which is the column's own memory if all rows are usable."""
    ok = pc.fill_null(pc.list_value_length(features), -1).to_numpy(zero_copy_only=False) == dim
    kept = features if ok.all() else features.filter(pa.array(ok))
    matrix = kept.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    finite = np.isfinite(matrix).all(axis=1)
    if not finite.all():
        ok[np.flatnonzero(ok)[~finite]] = False
        matrix = matrix[finite]
    return ok, matrix


def _spread(values: np.ndarray, ok: np.ndarray) -> pa.Array:
    """``values`` at the places of ``ok``, nulls elsewhere."""
    if ok.all():
        return pa.array(values)
    full = np.zeros(len(ok), values.dtype)
    full[ok] = values
    return pa.array(full, mask=~ok)


def _estimates(points: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """points x others squared distances by one matrix product, and by how much those of each
    point can be off. Not a number where the squares are too large."""
    with np.errstate(all="ignore"):
        middle = others.mean(axis=0)
        points, others = points - middle, others - middle
        a, b = (points * points).sum(axis=1), (others * others).sum(axis=1)
        left = np.column_stack([-2 * points, a, np.ones(len(a))])
        right = np.column_stack([others, np.ones(len(b)), b])
        return left @ right.T, 1e-15 * (points.shape[1] + 8) * (a + b.max()) + 1e-300


def _distances(points: np.ndarray, rows: np.ndarray, others: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """The exact distance of each pair of rows, adding squares in dimension order."""
    found = np.empty(len(rows))
    with np.errstate(over="ignore"):
        for at in range(0, len(rows), PAIRS_AT_ONCE):
            part = slice(at, at + PAIRS_AT_ONCE)
            apart = points[rows[part]] - others[other_rows[part]]
            apart *= apart
            found[part] = np.sqrt(np.add.accumulate(apart, axis=1, out=apart)[:, -1])
    return found


def _nearest(matrix: np.ndarray, coords: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the nearest center (the first on ties) and the distance to it,
    for every row of ``matrix``. Only centers that may be nearest by their estimate get an
    exact distance."""
    best, where = np.full(len(matrix), np.inf), np.zeros(len(matrix), np.int64)
    step = max(1, ESTIMATES_AT_ONCE // len(coords))
    for at in range(0, len(matrix), step):
        part = matrix[at:at + step]
        near, blur = _estimates(part, coords)
        row, center = np.nonzero(~(near > (near.min(axis=1) + 2 * blur)[:, None]))
        distance = _distances(part, row, coords, center)
        # Rows come in order, and so do the centers of a row.
        starts = np.searchsorted(row, np.arange(len(part)))
        best[at:at + step] = np.minimum.reduceat(distance, starts)
        first = np.flatnonzero(distance == best[at:at + step][row])
        where[at:at + step] = center[first[np.searchsorted(row[first], np.arange(len(part)))]]
    return where, best


def nearest_distances(matrix: np.ndarray, coords: np.ndarray) -> np.ndarray:
    """Distance from every row of ``matrix`` to the nearest row of ``coords``, computed
    with the same additions in the same order as the column functions below, so the
    numbers are identical to theirs. For a few rows held by the driver."""
    _, best = _nearest(np.asarray(matrix, dtype=np.float64), np.asarray(coords, dtype=np.float64))
    return best


def _center_matrix(centers) -> tuple[np.ndarray, np.ndarray]:
    ordered = sorted((int(cid), [float(x) for x in c]) for cid, c in centers)
    ids = np.array([cid for cid, _ in ordered], dtype=np.int64)
    coords = np.array([c for _, c in ordered], dtype=np.float64)
    return ids, coords


def nearest_center_of(centers) -> Callable[[Column], Column]:
    """A column function giving struct ``(distance, cluster_id)`` of the nearest of the
    given ``(cluster_id, coordinates)`` centers, ties to the smallest cluster_id; null
    for a vector that is null, not finite or of another length. The centers (k x d
    numbers) travel inside the function; points are processed in Arrow batches."""
    ids, coords = _center_matrix(centers)
    dim = coords.shape[1]

    @F.arrow_udf("struct<distance:double, cluster_id:int>")
    def nearest(features: pa.Array) -> pa.Array:
        ok, matrix = _usable(features, dim)
        where, best = _nearest(matrix, coords)
        return pa.StructArray.from_arrays(
            [_spread(best, ok), _spread(ids[where].astype(np.int32), ok)], ["distance", "cluster_id"]
        )

    return nearest


def min_distance_to(centers) -> Callable[[Column], Column]:
    """A column function giving the distance from a vector to the nearest of the
    given centers (null for a null vector or one of another length)."""
    _, coords = _center_matrix(centers)
    dim = coords.shape[1]

    @F.arrow_udf("double")
    def min_distance(features: pa.Array) -> pa.Array:
        ok, matrix = _usable(features, dim)
        return _spread(_nearest(matrix, coords)[1], ok)

    return min_distance


#: Distances computed at a time where all of them are returned.
DISTANCES_AT_ONCE = 1_000_000
CENTER_DISTANCES = "point_id long, cluster_id int, distance double"


def distances_to(centers) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` over points (point_id, features) that gives a row for
    every point and center (columns ``CENTER_DISTANCES``), a bounded number at a time."""
    ids, coords = _center_matrix(centers)
    step = max(1, DISTANCES_AT_ONCE // len(ids))

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ok, matrix = _usable(part.column(1), coords.shape[1])
                points = part.column(0).to_numpy(zero_copy_only=False)[ok]
                columns = [
                    np.repeat(points, len(ids)),
                    np.tile(ids.astype(np.int32), len(points)),
                    np.sqrt(_squared_distances(matrix, coords)).ravel(),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["point_id", "cluster_id", "distance"])

    return every


def nearest_distance_by_set(sets) -> Callable[[Column, Column], Column]:
    """A column function of (group, vector) giving struct ``s0, s1, ...``: field i is
    the distance from the vector to the nearest center of the i-th given
    ``(group, centers)`` set when the row's group is that set's and the vector is
    finite and as long as its centers, else null. One Arrow pass serves every set, so
    a table holding several groups is read once for all of them."""
    prepared = [(group, _center_matrix(centers)[1]) for group, centers in sets]
    fields = ", ".join(f"s{i}: double" for i in range(len(prepared)))

    @F.arrow_udf(f"struct<{fields}>")
    def by_set(groups: pa.Array, features: pa.Array) -> pa.Array:
        columns = []
        for group, coords in prepared:
            own = pc.fill_null(pc.equal(groups, group), False).to_numpy(zero_copy_only=False)
            ok, matrix = _usable(features.filter(pa.array(own)), coords.shape[1])
            own[np.flatnonzero(own)[~ok]] = False
            columns.append(_spread(_nearest(matrix, coords)[1], own))
        return pa.StructArray.from_arrays(columns, [f"s{i}" for i in range(len(columns))])

    return by_set


def running_nearest_distances(centers: Sequence[Sequence[float]]) -> Callable[[pd.Series], np.ndarray]:
    """A function of a pandas Series of vectors giving the n x k matrix whose column j
    is each vector's distance to the nearest of ``centers[0..j]``, computed as the
    column functions above compute distances. For use inside ``mapInPandas``."""
    coords = np.array([[float(x) for x in c] for c in centers], dtype=np.float64)

    def running(features: pd.Series) -> np.ndarray:
        if len(features) == 0:
            return np.zeros((0, coords.shape[0]))
        matrix = np.stack(features.to_numpy()).astype(np.float64)
        return np.minimum.accumulate(np.sqrt(_squared_distances(matrix, coords)), axis=1)

    return running


CLUSTER_SUMS = (
    "set int, cluster_id int, n_points long, total_weight long, sum_distance double, max_distance double, "
    "sum_wx array<double>"
)


class _ClusterSums:
    """Running sums of the points nearest to each center of a set."""

    def __init__(self, centers):
        self.ids, self.coords = _center_matrix(centers)
        k, self.dim = self.coords.shape
        self.n, self.total = np.zeros(k, np.int64), np.zeros(k, np.int64)
        self.far, self.longest, self.sum_wx = np.zeros(k), np.zeros(k), np.zeros((k, self.dim))

    def add(self, weights: np.ndarray, features: pa.Array) -> None:
        ok, matrix = _usable(features, self.dim)
        where, best = _nearest(matrix, self.coords)
        weights, k = weights[ok], len(self.ids)
        self.n += np.bincount(where, minlength=k)
        self.far += np.bincount(where, best, minlength=k)
        np.add.at(self.total, where, weights)
        np.maximum.at(self.longest, where, best)
        for j in range(self.dim):
            self.sum_wx[:, j] += np.bincount(where, weights * matrix[:, j], minlength=k)

    def rows(self, name: int) -> pa.RecordBatch:
        """The clusters that have points (columns ``CLUSTER_SUMS``)."""
        met = np.flatnonzero(self.n)
        ends = pa.array(np.arange(len(met) + 1, dtype=np.int32) * self.dim)
        lists = pa.ListArray.from_arrays(ends, pa.array(self.sum_wx[met].ravel()))
        columns = [x[met] for x in (self.ids.astype(np.int32), self.n, self.total, self.far, self.longest)]
        columns = [pa.array(x) for x in (np.full(len(met), name, np.int32), *columns)]
        return pa.RecordBatch.from_arrays([*columns, lists], [field.split()[0] for field in CLUSTER_SUMS.split(", ")])


def cluster_sums_of(sets) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` over points (weight, features) that gives one row
    for each cluster met in a partition, for every center set of ``sets`` (number ->
    centers): points, weight, distances and weighted coordinates of the points nearest to
    that center (columns ``CLUSTER_SUMS``)."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = {name: _ClusterSums(centers) for name, centers in sets.items()}
        for batch in batches:
            weights = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for one in running.values():
                one.add(weights, batch.column(1))
        for name, one in running.items():
            yield one.rows(name)

    return sums


def _exponentials(seed: int, round_no: int, ids: np.ndarray) -> np.ndarray:
    """-ln(u) of every point for a round, as ``quarry.functions.sampling`` defines u."""
    start = hashlib.md5(f"{seed}:{round_no}:".encode())
    found = np.empty(len(ids))
    for i, point_id in enumerate(ids.tolist()):
        one = start.copy()
        one.update(str(point_id).encode())
        found[i] = int.from_bytes(one.digest()[:6], "big")
    return -np.log((found + 0.5) / 2.0**48)


REPRESENTATIVES = "point_id long, weight long, features array<double>"


def representatives_of(k: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function for ``applyInPandas`` over one group of points (point_id, features) that
    draws up to ``k`` of them as seeds of the group and weights each by the number of points
    nearest to it, ties to the earlier draw (columns ``REPRESENTATIVES``)."""

    def represent(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, matrix = pdf["point_id"].to_numpy(), np.stack(pdf["features"].to_numpy())
        nearest, owner, drawn = np.full(len(ids), np.inf), np.zeros(len(ids), np.int64), []
        while len(drawn) < k:
            keys = _exponentials(seed, len(drawn), ids)
            if drawn:
                keys = np.divide(keys, nearest, out=np.full(len(ids), np.inf), where=nearest > 0)
                if not (nearest > 0).any():
                    break
            new = int(np.lexsort((ids, keys))[0])
            distance = nearest_distances(matrix, matrix[new : new + 1])
            owner[distance < nearest] = len(drawn)
            np.minimum(nearest, distance, out=nearest)
            drawn.append(new)
        weights = np.bincount(owner, minlength=len(drawn))
        return pd.DataFrame({"point_id": ids[drawn], "weight": weights, "features": list(matrix[drawn])})

    return represent
