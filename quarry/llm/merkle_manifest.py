"""A Merkle manifest of a dataset, and the check of single rows against it.

Every row is a leaf. The leaves of a group, in order, are hashed three at a time until one
hash is left, and the groups' hashes likewise up to the root. A row is checked without
reading any other: its hash is folded with its siblings, level by level, and must give the
root.

The built levels are stored as rows that link a node to an ancestor four levels up, with
the siblings met on the way. A recursive query climbs these links from all rows at once;
every step of it is one join of small rows. So neither the number of rows nor a group that
holds most of them matters to any single task. Hashes travel as bytes and are hashed as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.common import broadcast_if_small, materialize, with_scalars

#: Nodes under one parent, and the levels that one stored link spans.
RUN, SPAN = 3, 4
#: Links above the lowest ones that are broadcast, of at most 600 bytes each.
BROADCAST_LINKS = 100_000
#: Name of the tree over the groups. Groups are named "" (null) or "=" and their value.
TOP = "top"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: list[Column]) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and its text; ``-`` for
    a null. So no two different rows have the same text to hash."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts])


def numbered(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (with a column ``tree``) and their place within their tree, from 0, in the
    given order. The rows are sorted across the cluster and counted once for each sorted
    part, so a large tree isn't numbered by one task."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = materialize(spark, ranged.withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).alias("part")
    counts = ranged.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = "coalesce(sum(n) over (partition by tree order by part rows between unbounded preceding and 1 preceding), 0)"
    starts = materialize(spark, counts.select("tree", "part", (F.expr(earlier) - F.col("first")).alias("start")))
    placed = ranged.withColumn("part", part).join(starts, ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("start")).drop("part", "start")


def _level_up(hashes: Column) -> Column:
    """The hashes of consecutive runs."""
    runs = F.sequence(F.lit(1), F.size(hashes), F.lit(RUN))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(hashes, i, RUN), ""), 256))


def _siblings(hashes: Column, at: Column) -> Column:
    """The hashes before and after the one at place ``at`` (from 0) of its run, as bytes."""
    own = F.pmod(at, F.lit(RUN))
    first = at - own + 1
    return F.struct(
        F.unhex(F.array_join(F.slice(hashes, first, own), "")).alias("before"),
        F.unhex(F.array_join(F.slice(hashes, at + 2, RUN - 1 - own), "")).alias("after"),
    )


def _runs_of_runs(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, n, place, hash, leaf; ``n`` nodes in the tree) gathered by the ancestor
    ``SPAN`` levels up: level0 holds their hashes, level1 those of their runs, and so on.
    A tree that ends earlier keeps its top hash."""
    own = F.sort_array(F.collect_list(F.struct("place", "hash", "leaf"))).alias("nodes")
    groups = nodes.groupBy("tree", "n", F.expr(f"place div {RUN**SPAN}").alias("up")).agg(own)
    groups = groups.withColumn("level0", F.col("nodes.hash"))
    for i in range(SPAN):
        below = F.col(f"level{i}")
        groups = groups.withColumn(f"level{i + 1}", F.when(F.col("n") > RUN**i, _level_up(below)).otherwise(below))
    return groups


def _links(groups: DataFrame, height: int) -> DataFrame:
    """The nodes of ``groups``, each with its ancestor and the siblings on the way there."""
    steps = [F.when(F.col("n") > RUN**i, _siblings(F.col(f"level{i}"), F.expr(f"int(at div {RUN**i})"))) for i in range(SPAN)]
    return groups.select("*", F.posexplode("nodes").alias("at", "node")).select(
        "tree", F.lit(height).alias("height"), "node.place", F.col("tree").alias("up_tree"),
        F.lit(height + 1).alias("up_height"), F.col("up").alias("up_place"),
        F.array_compact(F.array(*steps)).alias("path"), "node.leaf",
    )


def build_trees(spark: SparkSession, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links of all trees over ``leaves`` (tree, place, hash, leaf), and the top node of
    each tree: tree, height, hash. The lowest links, of height 0, carry ``leaf``, a struct."""
    sizes = broadcast_if_small(spark, leaves.groupBy("tree").agg(F.count("*").alias("n")))
    nodes, links, tops = leaves.join(sizes, "tree"), [], []
    while True:
        groups = materialize(spark, _runs_of_runs(nodes))
        links.append(_links(groups, len(links)))
        nodes = groups.select(
            "tree", F.ceil(F.col("n") / RUN**SPAN).alias("n"), F.col("up").alias("place"),
            F.col(f"level{SPAN}")[0].alias("hash"), F.lit(None).cast(leaves.schema["leaf"].dataType).alias("leaf"),
        )
        tops.append(nodes.where("n = 1").select("tree", F.lit(len(links)).alias("height"), "hash"))
        nodes = nodes.where("n > 1")
        if nodes.isEmpty():
            return reduce(DataFrame.union, links), reduce(DataFrame.union, tops)


_FOLDED = "aggregate({path}, {hash}, (h, p) -> unhex(sha2(lower(concat(hex(p.before), hex(h), hex(p.after))), 256)))"
_SIBLINGS = "aggregate({path}, X'', (s, p) -> concat(s, p.before, p.after))"
CLIMB_SQL = f"""
WITH RECURSIVE climb (row, step, leaf, tree, height, place, hash, siblings) AS (
    SELECT leaf.row, 0, leaf, up_tree, up_height, up_place,
           {_FOLDED.format(path="path", hash="leaf.found")}, {_SIBLINGS.format(path="path")}
    FROM {{leaves}}
    UNION ALL
    SELECT c.row, c.step + 1, NULL, l.up_tree, l.up_height, l.up_place,
           {_FOLDED.format(path="l.path", hash="c.hash")}, {_SIBLINGS.format(path="l.path")}
    FROM climb c JOIN {{links}} l ON c.tree = l.tree AND c.height = l.height AND c.place = l.place
)
SELECT max(leaf) AS leaf, lower(hex(max_by(hash, step))) AS folded_root,
       array_join(transform(array_sort(collect_list(struct(step, siblings))), s -> hex(s.siblings)), '') AS siblings
FROM climb GROUP BY row
"""
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def _climbed(spark: SparkSession, leaves: DataFrame, links: DataFrame) -> DataFrame:
    """For each of the lowest links, ``leaves``, its leaf, the root that the present hash of
    its row leads to, and the hash of all siblings."""
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")  # the query ends at the root, whatever the number of rows
    try:
        climbed = spark.sql(CLIMB_SQL, leaves=leaves, links=links)
        return materialize(spark, climbed.select("leaf.*", "folded_root", F.sha2(F.lower("siblings"), 256).alias("proof")))
    finally:
        spark.conf.set(_ROW_LIMIT, limit)


def check_rows(
    spark: SparkSession,
    rows: DataFrame,
    columns: list[str],
    found: dict[str, str],
    key: str = "doc_id",
    group: str = "source",
) -> DataFrame:
    """Build the manifest of ``rows`` and check each row as it is found now.

    A leaf hashes ``columns``; ``found`` names, for columns that may have changed, the ones
    that hold their present values. Leaves are ordered by ``key`` within a ``group``, and
    groups by name, null first. Returns key, leaf, subroot (the group's hash), root, proof
    (hash of the siblings on the way up), folded_root (where the present row leads) and
    verified. Rows with the same or no key are ordered by their hash; equal rows are leaves
    of their own. Nulls differ from empty values. An empty table gives an empty result.
    """
    hashed = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        row_digest([F.col(c) for c in columns]).alias("hash"),
        F.unhex(row_digest([F.col(found.get(c, c)) for c in columns])).alias("found"),
    )
    leaves = numbered(spark, materialize(spark, hashed), ["key", "hash"])
    leaf = F.struct("row", "key", F.unhex("hash").alias("hash"), "found", F.col("tree").alias("name")).alias("leaf")
    links, tops = build_trees(spark, leaves.select("tree", "place", "hash", leaf))
    groups = tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "height", "hash")
    groups = materialize(spark, numbered(spark, materialize(spark, groups), ["name"]))
    top_links, top = build_trees(spark, groups.select("tree", "place", "hash", F.struct("row").alias("leaf")))
    across = groups.select(
        F.col("name").alias("tree"), "height", F.lit(0).cast("long").alias("place"),
        F.lit(TOP).alias("up_tree"), F.lit(0).alias("up_height"), F.col("place").alias("up_place"),
        F.array().cast(links.schema["path"].dataType).alias("path"),
    )
    upper = links.where("height > 0").drop("leaf").union(top_links.drop("leaf")).union(across)
    upper = broadcast_if_small(spark, upper, BROADCAST_LINKS)
    climbed = _climbed(spark, links.where("height = 0"), upper)
    subroots = broadcast_if_small(spark, groups.select("name", F.col("hash").alias("subroot")))
    return with_scalars(climbed.join(subroots, "name"), top.agg(F.max("hash").alias("root"))).select(
        F.col("key").alias(key), F.lower(F.hex("hash")).alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
