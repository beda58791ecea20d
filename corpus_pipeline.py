"""From raw documents to token files: the steps that prepare a training corpus.

Each stage reads what its predecessor wrote. All but the last return documents, with the
columns they came with.

    python -c "import corpus_pipeline as p; from pyspark.sql import SparkSession; \\
        p.run(SparkSession.builder.getOrCreate(), '/data/tables').show()"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import find_benchmark_passages
from quarry.llm.mixing import mix_documents
from quarry.llm.quality import rate_documents
from quarry.llm.similar_sets import link_near_duplicates
from quarry.llm.token_files import default_tokenizer, read_token_files, write_token_files
from quarry.plans.common import materialize
from quarry.session import run_dir
from quarry.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines."""
    rated = rate_documents(spark, docs).where("kept")
    changed = F.col("n_boilerplate_words") > 0
    new = {
        "text": F.col("clean_text"),
        "n_chars": F.when(changed, F.length("clean_text").cast("long")).otherwise(F.col("n_chars")),
    }
    return rated.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id, or one without an
    id if none has one. Documents without words are copies only if id and text are equal."""
    hashed = docs.select("doc_id", F.xxhash64("text").alias("hash"), "text")
    groups = link_near_duplicates(spark, hashed, "hash").withColumnRenamed("doc_id", "hash").distinct()
    wordless = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "hash")
    first = hashed.drop("text").join(groups, "hash").groupBy("component_id", wordless).agg(F.min(row).alias("row"))
    first = materialize(spark, first.select(F.col("row.doc_id").alias("id"), F.col("row.hash").alias("hash")))
    same = "same_text" + "_" * max(map(len, docs.columns))  # longer than any column's name
    chosen = (F.xxhash64(docs["text"]) == first["hash"]) & docs["doc_id"].eqNullSafe(first["id"])
    kept = docs.join(first, chosen, "left_semi").withColumn(same, F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", same]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = find_benchmark_passages(spark, docs, read_table(spark, tables_dir, "benchmark"))
    leaks = leaks.select("text_hash").distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_hash"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_documents(spark, docs).where("mix_copies > 0")
    return mixed.withColumn("mix_copies", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus as token files in a new shared folder, and where each document lies."""
    folder = run_dir(spark, "corpus_tokens")
    write_token_files(docs, folder, default_tokenizer())
    return read_token_files(spark, folder)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored in a new shared folder."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
