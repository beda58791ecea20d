"""Fixity audit of WARC archives: find damaged records by comparing hash trees.

Each replica's records are hashed once. The hashes of the records in a range of offsets,
in order, give the hash of the range; sixteen ranges give that of a larger one, up to one
for the archive. Replicas whose archive hashes agree are equal. Where they differ, only the
ranges that differ are opened further, down to the records.

Ranges are cut by offset, not by count, so a lost record changes no range but its own. Every
range has a bounded number of parts, however large an archive is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.common import materialize

#: Bytes of an archive in the smallest range, and how many ranges make the next larger one.
RANGE_BYTES, FAN_OUT = 1 << 20, 16
#: Captures in one archive.
RECORDS = 1000


def warc_records(captures: DataFrame, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Captures as WARC response records: archive, offset and record (bytes). Captures with
    a row number of the same thousand share an archive, in order of their ``key``."""
    body = F.encode(F.coalesce(F.col(body), F.lit("")), "utf-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"), F.md5(F.col(key).cast("string")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col(url), F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "utf-8"), body, F.encode(F.lit("\r\n\r\n"), "utf-8"))
    archive = F.format_string("%09d.warc", F.floor(F.col(key) / RECORDS))
    records = captures.select(archive.alias("archive"), F.col(key).alias("key"), record.alias("record"))
    before = Window.partitionBy("archive").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0))
    return records.select("archive", offset.alias("offset"), "record")


def _hashed(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Archive, offset and hash of every record."""
    return materialize(
        spark,
        records.select(
            F.coalesce("archive", F.lit("")).alias("archive"),
            F.coalesce("offset", F.lit(-1)).cast("long").alias("place"),
            F.coalesce(F.sha2("record", 256), F.lit("no record")).alias("hash"),
        ),
    )


def _range_hashes(nodes: DataFrame, size: int) -> DataFrame:
    """Hashes of the ranges of ``size`` places, from the sorted hashes of what they hold."""
    parts = F.array_join(
        F.transform(F.sort_array(F.collect_set(F.struct("place", "hash"))), lambda x: F.concat_ws(":", x["place"], x["hash"])), ","
    )
    return nodes.groupBy("archive", F.floor(F.col("place") / size).alias("range")).agg(F.sha2(parts, 256).alias("hash")).select(
        "archive", F.col("range").alias("place"), "hash"
    )


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places whose hash differs or that only one side has."""
    both = left.withColumnRenamed("hash", "expected").join(right.withColumnRenamed("hash", "found"), ["archive", "place"], "full")
    return both.where(~F.col("expected").eqNullSafe(F.col("found")))


def audit_replica(spark: SparkSession, original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs from ``original``: archive, offset, status
    (changed, missing or added), expected and found (SHA-256 of the record).

    Both tables have archive, offset and record. Equal rows of one table are one record;
    several different records at one place are compared as a whole set, each by itself. A
    null archive counts as "", a null offset as -1, and a null record differs from every
    other one. Empty tables and extra columns are fine.
    """
    sides = [_hashed(spark, x).distinct() for x in (original, replica)]
    longest = sides[0].union(sides[1]).agg(F.max("place")).first()[0] or 0
    levels = [[materialize(spark, _range_hashes(s, RANGE_BYTES)) for s in sides]]
    size = RANGE_BYTES
    while size <= longest:
        levels.append([materialize(spark, _range_hashes(s, FAN_OUT)) for s in levels[-1]])
        size *= FAN_OUT
    wrong = materialize(spark, _differing(*levels[-1]))
    for level in reversed(levels[:-1]):
        wrong = materialize(spark, _differing(*[_inside(s, wrong, FAN_OUT) for s in level]))
    inside = [_inside(s, wrong, RANGE_BYTES) for s in sides]
    # A hash that only one side has at a place; two such hashes are one changed record.
    only = [inside[i].join(inside[1 - i], ["archive", "place", "hash"], "left_anti") for i in (0, 1)]
    one = lambda df, name: df.groupBy("archive", "place").agg(F.concat_ws(",", F.sort_array(F.collect_list("hash"))).alias(name))
    changes = one(only[0], "expected").join(one(only[1], "found"), ["archive", "place"], "full")
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return changes.select("archive", F.col("place").alias("offset"), status.alias("status"), "expected", "found")


def _inside(nodes: DataFrame, ranges: DataFrame, size: int) -> DataFrame:
    """The nodes that lie in one of the given ranges of ``size`` places."""
    ranges = ranges.select("archive", F.col("place").alias("range"))
    return nodes.withColumn("range", F.floor(F.col("place") / size)).join(ranges, ["archive", "range"], "left_semi").drop("range")
