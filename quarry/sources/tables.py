"""Readers of the raw input tables and of plain text files.

Tables are Parquet, one folder or file per table under a tables folder, named
``<tables_dir>/<name>.parquet``. Text files are read with ``spark.read.text``, one row
per file line, which accepts files, folders and globs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import number_tokens, is_number


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "number_lines")


def vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vector_lines")


def point_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "point_weights")


def center_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "center_sets")


def read_number_file(spark: SparkSession, path: str) -> DataFrame:
    """All numbers of text files of white-space separated numbers, as ``value DOUBLE``.
    The job fails on the first malformed token."""
    tokens = spark.read.text(path).select(F.explode(number_tokens(F.col("value"))).alias("token"))
    guarded = tokens.where(
        F.when(is_number(F.col("token")), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed number token: "), F.col("token")))
        )
    )
    return guarded.select(F.col("token").cast("double").alias("value"))


def read_text_documents(spark: SparkSession, path: str) -> DataFrame:
    """One document per line of text files, blank lines included, as
    ``doc_id BIGINT, text STRING``. Ids are unique but only stable while the files and
    their splits are unchanged."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("doc_id"), F.col("value").alias("text")
    )


def read_vector_file(spark: SparkSession, path: str) -> DataFrame:
    """One point per line of text files, coordinates separated by one space, as raw
    ``point_id BIGINT, line STRING`` rows ready for ``operators.vectors.parse_vectors``."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("point_id"), F.col("value").alias("line")
    )


def text_files(spark: SparkSession, path: str) -> DataFrame:
    """A text file, or all files in a folder and its subfolders; CR LF, CR and LF end a line."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def _place(path: Column) -> Column:
    """A file's address with one slash after the scheme, as Spark writes it in some places."""
    return F.regexp_replace(path, "^([^:/]+):/+", "$1:/")


def text_lines_of(files: DataFrame) -> DataFrame:
    """The lines of ``text_files``: path and line."""
    return files.select(_place(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("line"))


def names_of(files: DataFrame) -> DataFrame:
    """Every file of ``text_files``, empty ones included: path and file_name. The names come
    from Spark's own list of the files; none is read."""
    paths = files.sparkSession.createDataFrame([(name,) for name in files.inputFiles()], "path string")
    last = F.replace(F.element_at(F.split("path", "/"), -1), F.lit("+"), F.lit("%2B"))
    return paths.select(_place(F.col("path")).alias("path"), F.url_decode(last).alias("file_name"))


def numbered_lines(files: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The lines of ``text_files`` with their 0-based numbers: line_no and line; files in a folder
    follow each other by path. A large file is read in splits by many tasks: ``store`` writes
    the lines as they are read and returns them, then the lines of each split are counted and
    the splits before it added up. So the numbers don't depend on how the file is split."""
    rows = store(
        files.select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"),
        )
    )
    counts = rows.groupBy("path", "split").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = Window.orderBy("path", "split").rowsBetween(Window.unboundedPreceding, -1)  # one row for each split
    starts = counts.select("path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("start"))
    return rows.join(F.broadcast(starts), ["path", "split"]).select((F.col("row") + F.col("start")).alias("line_no"), "line")
