"""k-means++-style seeding and Lloyd refinement as sequences of Spark jobs.

Seeding (Arthur and Vassilvitskii, 2007, on plain distance): round 0 draws a point
uniformly; round r draws a point with probability weight x distance to the nearest
center drawn so far, using the hash-keyed draw of ``quarry.functions.sampling``. Each
pass over the points folds the newest centers into a running ``min_dist`` column and
draws the next round exactly; it also returns a few candidates that let the driver
settle the following rounds exactly without another pass (see ``seed_centers``).
Seeding costs O(n * k * d) arithmetic in about k / 8 passes when most draws check
out; only the drawn points and the candidates reach the driver.

Refinement moves every center to the weighted mean of its points and keeps a step
only if the k-median cost strictly falls. One pass over the points gives both the
cost of the current centers and the next candidate, so ``iterations`` steps take
``iterations + 1`` passes.

Both loops can record every round and step in a ``ProgressLog``; a restarted job
reloads them and continues with the same result. The running distances are written
to the log every ``snapshot_every`` rounds, which also bounds the plan's lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sampling import draw_key
from quarry.functions.vectors import min_distance_to, nearest_distances
from quarry.operators.clustering import Centers, cluster_sums_by_set, step_from_sums
from quarry.plans.common import materialize
from quarry.sources.progress import ProgressLog

SUMS_FIELDS = ("set", "cluster_id", "dim", "n_points", "total_weight", "sum_distance", "max_distance", "sum_wx")


def _with_centers(state: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Fold centers into the running ``min_dist`` column in one projection."""
    if not centers:
        return state
    nearest = min_distance_to(list(enumerate(centers)))(F.col("features"))
    return state.withColumn("min_dist", F.least(F.col("min_dist"), nearest))


# Rounds one pass over the points can settle, and the mean number of candidates per
# later round that it returns to check them.
BATCH_ROUNDS = 8
CANDIDATES_PER_ROUND = 32


def _seeding_pass(current: DataFrame, seed: int, r: int, later: list[int], threshold: float | None):
    """One aggregation over the points (with ``mass``): the total mass, the exact draw
    of round ``r`` (smallest key, ties to the smaller point_id, points of mass 0
    excluded) and, for the rounds ``later``, the candidates: point_id, weight,
    min_dist, features and E of each later round."""
    mass = F.col("mass")
    positive = mass > 0
    key = F.when(positive, F.struct((draw_key(seed, r, F.col("point_id")) / mass).alias("key"), F.col("point_id")))
    aggs = [
        F.sum(mass).alias("total_mass"),
        F.min_by(F.struct("point_id", "features"), key).alias("draw"),
    ]
    if later:
        exps = [f"e{i}" for i in range(len(later))]
        current = current.select(
            "*", *[draw_key(seed, q, F.col("point_id")).alias(e) for q, e in zip(later, exps)]
        )
        below = F.least(*[F.col(e) / mass for e in exps]) if len(exps) > 1 else F.col(exps[0]) / mass
        candidate = F.struct("point_id", "weight", "min_dist", "features", F.array(*exps).alias("exps"))
        aggs.append(F.collect_list(F.when(positive & (below < F.lit(threshold)), candidate)).alias("candidates"))
    return current.agg(*aggs).collect()[0]


def _certain_draws(candidates, later: list[int], threshold: float, drawn: list[float]):
    """Replay the rounds ``later`` on the candidates, ``drawn`` being the center just
    drawn; yield ``(round, point_id, features)`` for each round whose draw is certain
    and stop at the first that is not."""
    if not candidates:
        return
    ids = np.array([int(c["point_id"]) for c in candidates], dtype=np.int64)
    weights = np.array([float(c["weight"]) for c in candidates])
    coords = np.array([[float(x) for x in c["features"]] for c in candidates])
    exps = np.array([[float(e) for e in c["exps"]] for c in candidates])
    dist = np.minimum(np.array([float(c["min_dist"]) for c in candidates]), nearest_distances(coords, [drawn]))
    for j, q in enumerate(later):
        mass = weights * dist
        usable = mass > 0
        keys = np.full(len(ids), np.inf)
        keys[usable] = exps[usable, j] / mass[usable]
        best = np.lexsort((ids, keys))[0]
        if not (usable[best] and keys[best] < threshold):
            return
        yield q, int(ids[best]), coords[best].tolist()
        dist = np.minimum(dist, nearest_distances(coords, coords[best:best + 1]))


def seed_centers(
    spark: SparkSession,
    points: DataFrame,
    k: int,
    seed: int,
    log: ProgressLog | None = None,
    snapshot_every: int = 24,
    batch_rounds: int = BATCH_ROUNDS,
    candidates_per_round: int = CANDIDATES_PER_ROUND,
) -> list[tuple[int, int, list[float]]]:
    """Draw up to ``k`` seeds from ``points`` (point_id, weight, features); returns
    ``(round, point_id, features)`` in draw order. Fewer than k come back only when no
    point has mass left.

    The running distances live in a snapshot table that is rewritten every
    ``snapshot_every`` rounds (to the progress log, else to the session's checkpoint
    folder); in between, each round folds the few centers drawn since the snapshot
    into one projection, so plans stay small however large k is. A snapshot rewrites
    every point with its coordinates, while folding a few more centers into a pass
    costs little next to reading the points, so the interval trades one rewrite per
    ``snapshot_every`` rounds against at most ``snapshot_every - 1`` centers folded
    per pass (and refolded after a lost executor).

    One pass can settle up to ``batch_rounds`` rounds. Round r's key of a point is
    E / (weight x distance), where E = -ln(u) depends only on the seed, round and
    point, and the distance only falls as centers are added. So the key computed from
    this pass's distances is a lower bound of the key in any later round. The pass
    draws round r exactly (smallest key) and also returns the total mass and every
    point whose lower bound for one of the next rounds is below
    T = ``candidates_per_round`` / (total mass of the previous pass): on average at
    most that many points per round, as the mass never grows. The driver then replays
    those rounds on the candidates alone, with exact keys against the centers drawn in
    the batch. A round's best candidate is the true draw when its key is below T,
    because every other point's key is at least its bound, which is at least T. The
    first round that fails this check starts the next pass. The arithmetic is the
    same as in the pass (E comes from Spark; distances use the same numpy kernel), so
    the seeds equal those of one pass per round, whatever ``batch_rounds`` is.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    if batch_rounds < 1 or candidates_per_round < 1:
        raise ValueError("batch_rounds and candidates_per_round must be positive integers")
    seeds: list[tuple[int, int, list[float]]] = []
    if log is not None:
        drawn: dict[int, tuple[int, list[float]]] = {}
        for step in log.steps():
            if step.startswith("seeds-"):
                for r, point_id, features in log.value(step):
                    drawn[int(r)] = (int(point_id), [float(x) for x in features])
        while len(seeds) < k and len(seeds) in drawn:
            seeds.append((len(seeds), *drawn[len(seeds)]))
    recorded = len(seeds)

    def record_seed(r: int, point_id: int, features: list[float]) -> None:
        seeds.append((r, point_id, features))

    def record_pending() -> None:
        # One marker, written in the background, for the seeds drawn since the last
        # one (those of one pass); a crash redraws at most these rounds, with the same
        # result.
        nonlocal recorded
        if log is not None and len(seeds) > recorded:
            log.record_value(f"seeds-{len(seeds) - 1:05d}", [list(t) for t in seeds[recorded:]], background=True)
            recorded = len(seeds)

    if not seeds:
        first = (
            points.select("point_id", "features", draw_key(seed, 0, F.col("point_id")).alias("key"))
            .orderBy("key", "point_id")
            .limit(1)
            .collect()
        )
        if not first:
            raise ValueError("cannot seed an empty point set")
        record_seed(0, int(first[0]["point_id"]), [float(x) for x in first[0]["features"]])

    snapshot = points.select("point_id", "weight", "features").withColumn("min_dist", F.lit(float("inf")))
    covered = 0  # seeds folded into the snapshot
    if log is not None:
        for r in range(len(seeds) - 1, -1, -1):
            stored = log.load(f"mindist-{r:05d}")
            if stored is not None:
                snapshot, covered = stored, r + 1
                break
    snapshot = snapshot.persist(StorageLevel.MEMORY_AND_DISK)

    total_mass = None  # sum of weight x distance at the latest pass; never grows later
    while len(seeds) < k:
        r = len(seeds)
        recent = [f for _, _, f in seeds[covered:]]
        if len(recent) >= snapshot_every:
            record_pending()
            updated = _with_centers(snapshot, recent)
            if log is not None:
                updated = log.record(f"mindist-{len(seeds) - 1:05d}", updated)
            else:
                updated = materialize(spark, updated)
            snapshot.unpersist()
            snapshot, covered, recent = updated.persist(StorageLevel.MEMORY_AND_DISK), len(seeds), []
        current = _with_centers(snapshot, recent).withColumn(
            "mass", F.col("weight").cast("double") * F.col("min_dist")
        )
        later = list(range(r + 1, min(k, r + batch_rounds))) if total_mass else []
        threshold = candidates_per_round / total_mass if later else None
        result = _seeding_pass(current, seed, r, later, threshold)
        total_mass = result["total_mass"]
        if result["draw"] is None:
            break
        features = [float(x) for x in result["draw"]["features"]]
        record_seed(r, int(result["draw"]["point_id"]), features)
        if later:
            for q, point_id, coords in _certain_draws(result["candidates"], later, threshold, features):
                record_seed(q, point_id, coords)
        record_pending()
    snapshot.unpersist()
    record_pending()
    if log is not None:
        log.flush()
    return seeds[:k]


@dataclass
class Refinement:
    """Outcome of ``refine``: the final centers and the trace rows
    ``(iteration, candidate_cost, kept, current_cost)``."""

    centers: list[tuple[int, list[float]]]
    trace: list[tuple[int, float, bool, float]] = field(default_factory=list)

    @property
    def start_cost(self) -> float:
        return self.trace[0][1]

    @property
    def final_cost(self) -> float:
        return self.trace[-1][3]


def _pass(points: DataFrame, sets: dict[int, Centers], log: ProgressLog | None, step: str) -> dict[int, list]:
    """The cluster sums of every center set, by the set's number."""
    stored = log.value(step) if log is not None else None
    if stored is None:
        stored = [[r[f] for f in SUMS_FIELDS] for r in cluster_sums_by_set(points, sets).collect()]
        if log is not None:
            # Written while the next pass runs; a step whose marker is missing after a
            # crash is simply computed again, with the same sums.
            log.record_value(step, stored, background=True)
    found: dict[int, list] = {name: [] for name in sets}
    for row in stored:
        found[row[0]].append(dict(zip(SUMS_FIELDS, row)))
    return found


def refine_all(
    points: DataFrame, starts: Sequence[Centers], iterations: int, log: ProgressLog | None = None
) -> list[Refinement]:
    """Lloyd refinement with the k-median acceptance test, of several center sets at once:
    one pass over the points serves all sets that still improve."""
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    results, candidates = [], {}
    starts = [[(int(cid), list(c)) for cid, c in centers] for centers in starts]
    sums = _pass(points, dict(enumerate(starts)), log, "pass-00000")
    for i, centers in enumerate(starts):
        candidates[i], _, cost, _ = step_from_sums(sums[i], centers)
        results.append(Refinement(centers, [(0, cost, True, cost)]))
    for step in range(1, iterations + 1):
        if not candidates:
            break
        sums = _pass(points, candidates, log, f"pass-{step:05d}")
        for i, candidate in list(candidates.items()):
            following, _, cost, _ = step_from_sums(sums[i], candidate)
            kept = cost < results[i].final_cost
            results[i].trace.append((step, cost, kept, cost if kept else results[i].final_cost))
            if kept:
                results[i].centers, candidates[i] = candidate, following
            else:
                del candidates[i]
    if log is not None:
        log.flush()
    return results


def refine(
    spark: SparkSession,
    points: DataFrame,
    centers: Centers,
    iterations: int,
    log: ProgressLog | None = None,
) -> Refinement:
    """Lloyd refinement of one center set."""
    return refine_all(points, [centers], iterations, log)[0]
