"""URL filters: every capture judged by the block lists as they were when it was fetched.

Block lists change. Their dated entries (added, removed) become intervals in which an entry
was active, and each capture is joined with the entries active on its day. An entry is a
domain, which covers its subdomains, or a URL. So a capture is looked up under each parent
domain of its host and under its own address: equality joins that Spark can spread, with the
dates as a further condition.

An entry has at most one state a day, so an entry with very many changes has no more
intervals than there are days. Captures of one address on one day are looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.common import materialize

#: Longest name in the domain name system, and the most labels it can have. A longer host
#: can't be listed itself, but its parent domains can.
MAX_NAME, MAX_LABELS = 253, 127


def address(url: Column) -> Column:
    """A URL without scheme, user, port, fragment and final slashes, its host in lower case."""
    bare = F.regexp_replace(F.btrim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?|#.*$", "")
    host = F.regexp_extract(bare, r"^[^/?#:]*", 0)
    rest = F.regexp_replace(bare, r"^[^/?#:]*(?::[0-9]*)?", "")
    return F.concat(F.rtrim(F.lower(host), F.lit(".")), F.rtrim(rest, F.lit("/")))


def _lookups(url: Column) -> Column:
    """The names under which a list may hold a URL: its address, its host and all parents."""
    whole = address(url)
    labels = F.split(F.regexp_extract(whole, r"^[^/?#]*", 0), r"\.")
    last = F.slice(labels, F.greatest(F.size(labels) - MAX_LABELS + 1, F.lit(1)), F.lit(MAX_LABELS))
    parents = F.transform(last, lambda _, i: F.array_join(F.slice(last, i + 1, F.size(last)), "."))
    return F.array_distinct(F.concat(F.array(whole), F.filter(parents, lambda name: F.length(name) <= MAX_NAME)))


def active_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was active: list, entry, since and until (exclusive; null: still is).

    ``changes`` has list, entry, added (true, or false for removed) and day. An entry both
    added and removed on one day is active from then on, which errs on the side of blocking.
    Changes without an entry or a day say nothing and are left out."""
    known = changes.where("entry is not null and day is not null").select("list", address("entry").alias("entry"), "added", "day")
    daily = known.groupBy("list", "entry", "day").agg(F.max("added").alias("added"))
    then = F.lead("day").over(Window.partitionBy("list", "entry").orderBy("day"))
    return daily.withColumn("until", then).where("added").select("list", "entry", F.col("day").alias("since"), "until")


def judge_captures(
    spark: SparkSession, captures: DataFrame, changes: DataFrame, url: str = "url", fetched: str = "fetched_on"
) -> DataFrame:
    """Every row of ``captures`` with blocked_by: the entries active on its day that cover
    its URL, as a sorted array of structs (list, entry); empty if it may be used.

    Rows without a URL or a day match nothing. Repeated rows get equal results; an empty
    table stays empty. A column named blocked_by is replaced; others can't clash."""
    day = F.to_date(fetched)
    key = F.xxhash64(F.col(url), day)
    asked = captures.select(key.alias("capture"), F.col(url).alias("url"), day.alias("day")).distinct()
    asked = asked.where("day is not null").select("capture", "day", F.explode_outer(_lookups(F.col("url"))).alias("entry"))
    intervals = materialize(spark, active_intervals(changes))
    found = asked.join(intervals, "entry").where("since <= day and (until is null or day < until)")
    found = found.groupBy("capture").agg(F.sort_array(F.collect_set(F.struct("list", "entry"))).alias("found"))
    own = [c for c in captures.columns if c != "blocked_by"]
    rows = captures.select(F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in own]).alias("row"), key.alias("capture"))
    none = F.array().cast("array<struct<list:string,entry:string>>")
    return rows.join(materialize(spark, found), "capture", "left").select(
        *[F.col(f"row.`{c}`") for c in own], F.coalesce("found", none).alias("blocked_by")
    )
