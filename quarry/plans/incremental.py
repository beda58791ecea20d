"""Incremental jobs: stored partial results that follow newly ingested rows.

Rows belong to the time window of their ``ingested_at``. The job stores each window's
partial result together with the window's number of rows and a checksum of their ids and
of all that the result depends on. A later run computes only windows that are new or whose rows changed, all in one pass, and
merges the stored partial results for the answer. So rows that arrive late, in a window
merged before or in an earlier empty one, are counted like all others, and a run without
new rows computes nothing anew. A table corrected or replaced in place gets new results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import numeric as num
from quarry.operators import text as txt
from quarry.plans.common import write_table
from quarry.session import fingerprint, job_dir
from quarry.sources.progress import ProgressLog
from quarry.sources.tables import corpus_lines, number_lines

SECONDS_PER_DAY = 86400


def window_start(width_seconds: int) -> Column:
    """Start of a row's window in seconds since the epoch; -1 without a time."""
    start = F.floor(F.unix_seconds(F.col("ingested_at")) / F.lit(width_seconds)) * F.lit(width_seconds)
    return F.coalesce(start, F.lit(-1)).alias("window")


def rows_checksum(columns: Sequence[str]) -> Column:
    """A checksum of a group's rows in any order. It is a sum, so equal rows don't cancel
    out, and it tells a null from a missing value in another column."""
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return F.sum(row.cast("decimal(20,0)"))


def stored_partials(
    rows: DataFrame,
    log: ProgressLog,
    width_seconds: int,
    summarize: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
) -> DataFrame | None:
    """The partial results of all windows of ``rows``, or None without rows. They depend on
    ``columns`` only: a window in which one of these changed is computed anew.
    ``summarize`` turns rows with a ``window`` column into partial results with one. One
    number triple per window reaches the driver: a few hundred for years of weeks."""
    if width_seconds < 1:
        raise ValueError("the batch width must be at least one second")
    rows = rows.withColumn("window", window_start(width_seconds))
    seen = rows.groupBy("window").agg(F.count(F.lit(1)).alias("n"), rows_checksum(columns).alias("checksum"))
    current = {f"{r['window']}:{r['n']}:{r['checksum']}": int(r["window"]) for r in seen.collect()}
    if not current:
        return None

    def tables() -> dict[str, str]:
        """The stored table that holds each version of a window."""
        return {v: s for s in log.steps() if s.startswith("windows-") for v in log.value(s)}

    pending = sorted(current.keys() - tables().keys())
    if pending:
        name = fingerprint(pending)
        log.record(f"partials-{name}", summarize(rows.where(F.col("window").isin([current[v] for v in pending]))))
        log.record_value(f"windows-{name}", pending)
    held: dict[str, list[int]] = {}
    for version, step in tables().items():
        if version in current:
            held.setdefault(step, []).append(current[version])
    parts = [
        log.load(step.replace("windows-", "partials-", 1)).where(F.col("window").isin(windows))
        for step, windows in sorted(held.items())
    ]
    return reduce(DataFrame.unionByName, parts)


def word_count_incremental(spark: SparkSession, tables_dir: str, batch_days: int = 7) -> DataFrame:
    """Corpus-wide frequency of every word (word, n), from partial counts stored for every
    ``batch_days`` days of corpus_lines."""
    width = int(batch_days * SECONDS_PER_DAY)
    log = ProgressLog(spark, job_dir(spark, "word_count_windows", fingerprint(tables_dir.rstrip("/"), width)))
    count = lambda rows: txt.document_term_counts(rows, "window")
    partials = stored_partials(corpus_lines(spark, tables_dir), log, width, count, ["line_id", "text"])
    if partials is None:
        return spark.createDataFrame([], "word string, n bigint")
    counts = partials.groupBy("word").agg(F.sum("n").alias("n"))
    return write_table(spark, counts, "word_count_incremental", "counts")


STATISTICS_COLUMNS = ("n_bad", "n_values", "max_value", "mean", "m2")


def merge_statistics(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two tables of per-file statistics (file_name plus ``STATISTICS_COLUMNS``)
    into one row per file, with Chan et al.'s pairwise update of the mean and of the
    sum of squared deviations. A file in only one table keeps its row."""
    left = a.select("file_name", *[F.col(c).alias(f"a_{c}") for c in STATISTICS_COLUMNS])
    right = b.select("file_name", *[F.col(c).alias(f"b_{c}") for c in STATISTICS_COLUMNS])
    both = left.join(right, "file_name", "full_outer")
    na = F.coalesce(F.col("a_n_values"), F.lit(0)).cast("double")
    nb = F.coalesce(F.col("b_n_values"), F.lit(0)).cast("double")
    n = na + nb
    delta = F.col("b_mean") - F.col("a_mean")
    mean = (
        F.when(nb == 0, F.col("a_mean"))
        .when(na == 0, F.col("b_mean"))
        .otherwise(F.col("a_mean") + delta * nb / n)
    )
    m2 = (
        F.when(nb == 0, F.col("a_m2"))
        .when(na == 0, F.col("b_m2"))
        .otherwise(F.col("a_m2") + F.col("b_m2") + delta * delta * na * nb / n)
    )
    return both.select(
        "file_name",
        (F.coalesce(F.col("a_n_bad"), F.lit(0)) + F.coalesce(F.col("b_n_bad"), F.lit(0))).cast("long").alias("n_bad"),
        n.cast("long").alias("n_values"),
        F.greatest(F.col("a_max_value"), F.col("b_max_value")).alias("max_value"),
        mean.alias("mean"),
        m2.alias("m2"),
    )


def pool_statistics(partials: DataFrame) -> DataFrame:
    """One row per file from any number of partial statistics of it: the mean of all
    values, and the squared deviations from it (as ``merge_statistics`` for two)."""
    file = Window.partitionBy("file_name")
    mean = F.try_divide(F.sum(F.col("mean") * F.col("n_values")).over(file), F.sum("n_values").over(file))
    centered = partials.withColumn("pooled", mean)
    shift = F.col("mean") - F.col("pooled")
    return centered.groupBy("file_name").agg(
        F.sum("n_bad").alias("n_bad"),
        F.sum("n_values").alias("n_values"),
        F.max("max_value").alias("max_value"),
        F.max("pooled").alias("mean"),
        F.sum(F.col("m2") + F.col("n_values") * shift * shift).alias("m2"),
    )


def numeric_profile_incremental(spark: SparkSession, tables_dir: str, batch_days: int = 7) -> DataFrame:
    """The per-file profile (file_name, valid, n_values, max_value, norm_mean,
    norm_stddev), from partial statistics stored for every ``batch_days`` days of
    number_lines."""
    width = int(batch_days * SECONDS_PER_DAY)
    log = ProgressLog(spark, job_dir(spark, "numeric_profile_windows", fingerprint(tables_dir.rstrip("/"), width)))
    summarize = lambda rows: num.file_statistics(rows, ["window"])
    partials = stored_partials(number_lines(spark, tables_dir), log, width, summarize, ["line_id", "file_name", "line"])
    if partials is None:
        return spark.createDataFrame(
            [], "file_name string, valid boolean, n_values bigint, max_value double, norm_mean double, norm_stddev double"
        )
    profile = num.profile_from_statistics(pool_statistics(partials))
    return write_table(spark, profile, "numeric_profile_incremental", "profiles")
