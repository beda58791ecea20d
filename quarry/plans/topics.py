"""Corpus files grouped by topic: the clustering program on weighted word counts.

A file's vector has a coordinate for each distinct word of the corpus, nearly all of them 0.
So vectors are kept as arrays of the words that count, in blocks of words that stay where they
are, and a center is known by the files that it is the mean of. Each block adds up its part
of every distance. Only the names of drawn files, the centers' sizes and the costs reach the
driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sampling import draw_key
from quarry.functions.word_blocks import BLOCK_SCORES, BLOCK_SUMS, scores_of_block, squares_of_block
from quarry.operators.terms import one_copy
from quarry.operators.text import word_count_by_corpus
from quarry.plans.common import broadcast_if_small, materialize, parts_by_size, spread_by_size, with_scalars, write_table
from quarry.sources.tables import corpus_lines

#: Squared lengths below this are what rounding leaves of 0.
_NOTHING = 1e-12

#: Pairs of file and word in a block, about. A task holds one block at a time.
BLOCK_PAIRS = 1_000_000


def file_vectors(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Word weights of each file from stored ``counts`` (corpus, word, n): block, corpus, words,
    scores and length, by which the scores are to be divided (0 for a file whose words are in
    all files). Every file has a row in each block that holds one of its words. The caller
    unpersists the result."""
    pairs, files = counts.agg(F.count("*"), F.count_distinct("corpus")).first()
    blocks = max(2 * spark.sparkContext.defaultParallelism, -(-pairs // BLOCK_PAIRS))
    dealt = counts.select(F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int").alias("block"), "corpus", "word", "n")
    dealt = dealt.repartition(blocks, "block").groupBy("block")
    scores = materialize(spark, dealt.applyInArrow(scores_of_block(files), BLOCK_SCORES))
    lengths = scores.groupBy("corpus").agg(F.sqrt(F.sum("squares")).alias("length"))
    vectors = scores.drop("squares").join(broadcast_if_small(spark, lengths), "corpus")
    # Stored in the order in which each pass needs it, so that no pass moves or sorts it again.
    return vectors.repartition(blocks, "block").sortWithinPartitions("block").persist(StorageLevel.DISK_ONLY)


def nearest_centers(spark: SparkSession, vectors: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """The nearest center of each file, the first of equally near ones: corpus, cluster_id,
    distance. ``vectors`` has a column clusters with the places, in ``sizes``, of the centers
    that a file belongs to; ``sizes`` has the number of files by cluster_id."""
    sums = vectors.groupBy("block").applyInArrow(squares_of_block(list(sizes.values())), BLOCK_SUMS)
    sums = sums.groupBy("corpus").agg(
        *[F.sum(F.col(name)[i]).alias(f"{name}{i}") for i in range(len(sizes)) for name in ("apart", "shared")]
    )
    sums = materialize(spark, sums)
    totals = sums.where("corpus IS NULL").select(*[F.col(f"shared{i}").alias(f"total{i}") for i in range(len(sizes))])

    def distance(i: int):
        alone = F.col(f"total{i}") - F.col(f"shared{i}")  # the center's words that the file lacks
        return F.sqrt(F.col(f"apart{i}") + F.when(alone > _NOTHING, alone).otherwise(0.0))

    every = [F.struct(distance(i).alias("distance"), F.lit(c).alias("cluster_id")) for i, c in enumerate(sizes)]
    best = with_scalars(sums.where("corpus IS NOT NULL"), totals).select("corpus", F.array_min(F.array(*every)).alias("best"))
    return best.select("corpus", "best.cluster_id", "best.distance")


def _draw(candidates: DataFrame, seed: int, number: int, mass=None) -> str | None:
    """The file with the smallest key, the smaller name of equal ones."""
    keyed = candidates.select("corpus", draw_key(seed, number, F.col("corpus"), mass).alias("key"))
    row = keyed.orderBy("key", "corpus").first()
    return row["corpus"] if row else None


def cluster_files(spark: SparkSession, vectors: DataFrame, k: int, iterations: int, seed: int) -> DataFrame:
    """Seed and refine up to ``k`` centers of the files: corpus, cluster_id of the nearest
    final center and distance to it."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    drawn = _draw(vectors.select("corpus").distinct(), seed, 0)
    if drawn is None:
        return spark.createDataFrame([], "corpus string, cluster_id int, distance double")
    nearest, seeds = None, []
    while drawn is not None:
        of_new = F.when(F.col("corpus") == drawn, F.array(F.lit(0)))
        to_new = nearest_centers(spark, vectors.withColumn("clusters", of_new), {len(seeds): 1})
        if nearest is not None:
            best = F.min(F.struct("distance", "cluster_id")).alias("best")
            to_new = nearest.unionByName(to_new).groupBy("corpus").agg(best).select("corpus", "best.cluster_id", "best.distance")
        nearest = materialize(spark, to_new)
        seeds.append((drawn, len(seeds)))
        drawn = _draw(nearest.where("distance > 0"), seed, len(seeds), F.col("distance")) if len(seeds) < k else None

    cost = nearest.agg(F.avg("distance")).first()[0]
    members, sizes = spark.createDataFrame(seeds, "corpus string, cluster_id int"), {i: 1 for _, i in seeds}
    for _ in range(iterations):
        filled = {r["cluster_id"]: r["count"] for r in nearest.groupBy("cluster_id").count().collect()}
        # A center that no file is nearest to stays the mean of the files that it had.
        empty = members.where(~F.col("cluster_id").isin(list(filled)))
        members, sizes = materialize(spark, nearest.select("corpus", "cluster_id").unionByName(empty)), sizes | filled
        clusters = members.groupBy("corpus").agg(F.collect_list("cluster_id").alias("clusters"))
        moved = vectors.join(broadcast_if_small(spark, clusters), "corpus", "left")
        now = materialize(spark, nearest_centers(spark, moved, sizes))
        new_cost = now.agg(F.avg("distance")).first()[0]
        if not new_cost < cost:
            break
        nearest, cost = now, new_cost
    return nearest


def group_files_by_topic(spark: SparkSession, tables_dir: str, k: int = 8, iterations: int = 3, seed: int = 42) -> DataFrame:
    """Each corpus file with the group of files that use similar words: corpus, cluster_id,
    distance to the group's center. Published as a table."""
    lines = corpus_lines(spark, tables_dir)
    rows = one_copy(spread_by_size(spark, lines, "line_id"))
    # With most lines of a file in one task, few counts of a word have to meet.
    rows = rows.repartitionByRange(4 * parts_by_size(spark, lines), "corpus", "line_id")
    vectors = file_vectors(spark, materialize(spark, word_count_by_corpus(rows)))
    grouped = cluster_files(spark, vectors, k, iterations, seed)
    vectors.unpersist()
    return write_table(spark, grouped, "group_files_by_topic", "files")
