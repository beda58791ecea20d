"""Mixing sources to target weights by entropy balancing.

Every source gets a target of words. Document rates, the expected numbers of copies,
should meet the targets and differ as little as possible from one copy each. The solution
of this entropy problem tilts the rates exponentially by document size: with at most
``m`` copies, a document of ``n`` words gets the rate m / (1 + (m - 1) exp(-t n)), where the
tilt ``t`` of its source solves the dual problem. Newton's method finds all tilts at once;
each iteration is one aggregate over the corpus, counted by source and size beforehand,
that returns two sums for each source.

Rates are then rounded to whole copies. Documents of equal source and size are alike, so
it only matters how many of them get one more copy. These numbers are chosen from the
largest size to the smallest so that each makes up for the error left by the ones before;
which documents it are follows from their hashes.

The driver holds one number for each source of the mix, never one for each document.
"""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarry.plans.common import materialize
from quarry.sources.tables import read_table

#: Sources by code point, null last, weigh these numbers in turn.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: Most copies of one document.
MOST = 2
#: Parts of a group of equally large documents, ranked apart.
PARTS = 64
_ROUNDS = 60


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of runs of characters other than space and tab to CR; 0 for a null text."""
    return pc.count_substring_regex(pc.fill_null(texts, ""), r"[^\x20\x09-\x0D]+").cast(pa.int64())


def weights_in_turn(sources: list[str | None], weights: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """``weights`` dealt to the sources in code point order, null last, again and again."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(weights[i % len(weights)]) for i, s in enumerate(ordered)}


def share_words(
    sizes: dict[str | None, int], weights: dict[str | None, float], share: float = SHARE, most: float = MOST
) -> dict[str | None, float]:
    """Targets that sum to ``share`` times all sizes, by weight. A target stops at ``most``
    times its source's size, and the others take over the excess by weight."""
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else unit * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def _rate(size: Column, tilt: Column, most: float) -> Column:
    return F.lit(float(most)) / (1 + (most - 1) * F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), tilt * size))))


def solve_tilts(
    spark: SparkSession, counts: DataFrame, targets: dict[str, float], sizes: dict[str, int], most: float = MOST
) -> dict[str, float]:
    """For each source the tilt at which its documents' rates take its target of words.
    ``counts`` has a row (source, size, n) for each size of a source's documents. Targets of
    0 and of ``most`` times the size need infinite tilts."""
    fixed = {s: math.copysign(math.inf, t - sizes[s]) for s, t in targets.items() if not 0 < t < most * sizes[s]}
    tilts = {s: 0.0 for s in targets if s not in fixed}
    bounds = {s: [-math.inf, math.inf] for s in tilts}
    active = set(tilts)
    for _ in range(_ROUNDS):
        if not active:
            break
        now = spark.createDataFrame([(s, tilts[s]) for s in sorted(active)], "source string, tilt double")
        rate = _rate(F.col("size"), F.col("tilt"), most)
        slope = rate * (1 - rate / most) * F.col("size")
        sums = (
            counts.join(F.broadcast(now), "source")
            .groupBy("source")
            .agg(F.sum(rate * F.col("size") * F.col("n")), F.sum(slope * F.col("size") * F.col("n")))
        )
        for source, taken, steep in sums.collect():
            miss = targets[source] - taken
            if abs(miss) <= 1e-6 * targets[source]:
                active.discard(source)
                continue
            low, high = bounds[source]
            at = tilts[source]
            low, high = (at, high) if miss > 0 else (low, at)
            # Newton's step, unless it leaves what is known to hold the solution.
            new = at + miss / steep if steep > 0 else math.nan
            if not low < new < high:
                new = (low + high) / 2 if math.isfinite(low + high) else 2 * at + math.copysign(1 / sizes[source], miss)
            bounds[source], tilts[source] = [low, high], new
    return tilts | fixed


def _part(place: Column) -> Column:
    """The part, by hash, of a group of equally large documents that one belongs to."""
    return F.pmod(F.shiftright(place, 8), F.lit(PARTS))


def _rounded(most: int):
    """Whole copies for a source's sizes: ``base`` for all documents of a size and one more
    for ``extra`` of them."""

    def round_source(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size", ascending=False)
        due, base, extra = 0.0, [], []
        for size, n, rate in zip(cells["size"], cells["n"], cells["rate"], strict=True):
            due += n * rate * size
            copies = min(max(round(due / size), 0), most * n) if size else n
            base.append(copies // n)
            extra.append(copies % n)
            due -= copies * size
        return cells.assign(base=base, extra=extra)[["source", "size", "n", "base", "extra"]]

    return round_source


def mix_documents(
    spark: SparkSession,
    docs: DataFrame,
    weights=weights_in_turn,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    share: float = SHARE,
    most: int = MOST,
) -> DataFrame:
    """Every row of ``docs`` with how often the mix takes it.

    Adds mix_size (words of the text), mix_source_size and mix_target (words of its source,
    and of that in the mix) and mix_copies (0 to ``most``). ``weights`` maps the list of
    sources to their weights; the number of sources must suit the driver. A null source is
    a source; null, empty and blank texts have size 0 and are taken once; rows equal in id
    and text are taken alike; an empty table stays empty. Reruns agree. Columns of ``docs``
    with the names of the results are replaced.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source")
    place = F.xxhash64(F.col(doc_id), F.col(text))
    sized = materialize(spark, docs.select(key, word_count(F.col(text)).alias("size"), place.alias("place")))
    counts = materialize(spark, sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    sizes = {r[0]: r[1] for r in counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()}
    name = lambda k: k[1:] if k else None
    by_name = weights([name(k) for k in sizes])
    targets = share_words(sizes, {k: by_name[name(k)] for k in sizes}, share, most)
    tilts = solve_tilts(spark, counts, targets, sizes, most)
    goals = F.broadcast(
        spark.createDataFrame(
            [(k, sizes[k], float(targets[k]), tilts[k]) for k in sorted(sizes)],
            "source string, source_size long, target double, tilt double",
        )
    )
    cells = counts.join(goals, "source").select(
        "source", "size", "n", F.when(F.col("size") == 0, 1.0).otherwise(_rate(F.col("size"), F.col("tilt"), most)).alias("rate")
    )
    cells = cells.groupBy("source").applyInPandas(
        _rounded(most), "source string, size long, n long, base long, extra long"
    )
    cells = materialize(spark, cells)

    # One more copy for the documents of a size with the lowest hashes. Parts of a group
    # of equally large documents fill up in turn; only the last one filled is ranked.
    split = sized.join(cells.where("extra > 0"), ["source", "size"]).withColumn("part", _part(F.col("place")))
    in_turn = "partition by source, size order by part"
    filled = (
        split.groupBy("source", "size", "extra", "part").agg(F.count("*").alias("here"))
        .withColumn("before", F.expr(f"coalesce(sum(here) over ({in_turn} rows between unbounded preceding and 1 preceding), 0)"))
        .where("before < extra and before + here >= extra")
        .select("source", "size", F.col("part").alias("last_part"), (F.col("extra") - F.col("before")).alias("more"))
    )
    cut = (
        split.join(filled, ["source", "size"]).where("part = last_part")
        .withColumn("rank", F.expr("row_number() over (partition by source, size order by place)"))
        .where("rank = more")
        .select("source", "size", "last_part", F.col("place").alias("last_place"))
    )
    quota = materialize(spark, cells.join(cut, ["source", "size"], "left"))
    added = ["mix_size", "mix_source_size", "mix_target", "mix_copies"]
    row = docs.select(
        F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row"),
        key, word_count(F.col(text)).alias("size"), place.alias("place"), _part(place).alias("part"),
    )
    one_more = (F.col("part") < F.col("last_part")) | (
        (F.col("part") == F.col("last_part")) & (F.col("place") <= F.col("last_place"))
    )
    mixed = row.join(goals, "source").join(quota, ["source", "size"])
    return mixed.select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c not in added],
        F.col("size").alias("mix_size"),
        F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"),
        (F.col("base") + F.coalesce(one_more, F.lit(False)).cast("long")).alias("mix_copies"),
    )


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table mixed to the standard weights: for each document its words,
    its source's words and target, and the words that the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_documents(spark, docs).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
    )
