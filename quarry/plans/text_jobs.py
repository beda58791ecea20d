"""Corpus jobs over the ``corpus_lines`` table (one document per file line).

Every job counts every row, re-delivered copies included, and splits words with the
one-space rule of ``quarry.functions.text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import search, terms
from quarry.operators import text as ops
from quarry.plans.common import materialize, spread_by_size, spread_input, write_table
from quarry.session import run_dir
from quarry.sources.tables import corpus_lines

# DuckDB statement of the word rule, over a view ``corpus_lines``: one row per word
# occurrence with line_id, line_part, pos and word (positions 0-based).
TOKENS_SQL = r"""
WITH lines AS (
    SELECT line_id, corpus, unnest(generate_series(0, len(parts) - 1)) AS line_part, parts
    FROM (SELECT line_id, corpus, regexp_split_to_array(text, '\r\n|\r|\n') AS parts
          FROM corpus_lines WHERE text IS NOT NULL)
), line_text AS (
    SELECT line_id, corpus, line_part::INTEGER AS line_part, parts[line_part + 1] AS line FROM lines
), line_words AS (
    SELECT line_id, corpus, line_part,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS ws
    FROM line_text
)
SELECT line_id, corpus, line_part, (unnest(generate_series(0, len(ws) - 1)))::INTEGER AS pos, ws
FROM line_words WHERE len(ws) > 0
"""

TOKENIZE_SQL = f"""
SELECT line_id, line_part, pos, ws[pos + 1] AS word FROM ({TOKENS_SQL})
"""

WORD_COUNT_SQL = f"""
SELECT ws[pos + 1] AS word, count(*)::BIGINT AS n FROM ({TOKENS_SQL}) GROUP BY 1
"""

DOCUMENT_TERM_COUNTS_SQL = f"""
SELECT line_id, ws[pos + 1] AS word, count(*)::BIGINT AS n FROM ({TOKENS_SQL}) GROUP BY 1, 2
"""

WORD_COUNT_BY_CORPUS_SQL = f"""
SELECT corpus, ws[pos + 1] AS word, count(*)::BIGINT AS n FROM ({TOKENS_SQL}) GROUP BY 1, 2
"""

# UTF-16 length in DuckDB: code points plus one for each character above U+FFFF.
_UTF16_LEN = "(length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

WORD_LENGTHS_SQL = f"""
SELECT word, {_UTF16_LEN}::INTEGER AS word_length FROM ({WORD_COUNT_SQL})
"""

TEXT_STATISTICS_SQL = f"""
SELECT (SELECT count(*) FROM corpus_lines)::BIGINT AS n_rows,
       coalesce(sum(n), 0)::BIGINT AS n_tokens,
       count(*)::BIGINT AS vocabulary_size,
       avg({_UTF16_LEN})::DOUBLE AS avg_distinct_word_length
FROM ({WORD_COUNT_SQL})
"""

CORPUS_VOCABULARY_SQL = f"""
SELECT r.corpus, r.n_rows, coalesce(w.n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(w.vocabulary_size, 0)::BIGINT AS vocabulary_size, w.avg_distinct_word_length
FROM (SELECT corpus, count(*)::BIGINT AS n_rows FROM corpus_lines GROUP BY 1) r
LEFT JOIN (SELECT corpus, sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS vocabulary_size,
                  avg({_UTF16_LEN})::DOUBLE AS avg_distinct_word_length
           FROM ({WORD_COUNT_BY_CORPUS_SQL}) GROUP BY 1) w USING (corpus)
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT {_UTF16_LEN}::INTEGER AS word_length, count(*)::BIGINT AS n_words, sum(n)::BIGINT AS n_occurrences
FROM ({WORD_COUNT_SQL}) GROUP BY 1
"""

READ_DOCUMENTS_SQL = r"""
SELECT line_id, corpus, (unnest(generate_series(0, len(parts) - 1)))::INTEGER AS line_part,
       parts[unnest(generate_series(1, len(parts)))] AS document
FROM (SELECT line_id, corpus, regexp_split_to_array(text, '\r\n|\r|\n') AS parts
      FROM corpus_lines WHERE text IS NOT NULL)
"""

DOCUMENT_TOKEN_COUNTS_SQL = f"""
WITH one AS (
    SELECT line_id, min(corpus) AS corpus, count(*)::BIGINT AS n_copies FROM corpus_lines GROUP BY 1
), t AS (
    SELECT line_id, count(*) AS n_all, count(DISTINCT ws[pos + 1]) AS n_distinct FROM ({TOKENS_SQL}) GROUP BY 1
)
SELECT one.line_id, one.corpus, one.n_copies,
       coalesce(t.n_all // one.n_copies, 0)::BIGINT AS n_tokens,
       coalesce(t.n_distinct, 0)::BIGINT AS n_distinct
FROM one LEFT JOIN t USING (line_id)
"""

TOP_WORDS_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL}), total AS (SELECT sum(n) AS t FROM wc)
SELECT (row_number() OVER (ORDER BY n DESC, encode(word) ASC))::INTEGER AS rank, word, n,
       n / (SELECT t FROM total) AS share
FROM wc ORDER BY n DESC, encode(word) ASC LIMIT 100
"""

VOCABULARY_SIZE_SQL = f"SELECT vocabulary_size FROM ({TEXT_STATISTICS_SQL})"

AVG_DISTINCT_WORD_LENGTH_SQL = f"SELECT avg_distinct_word_length AS avg_length FROM ({TEXT_STATISTICS_SQL})"

# ingested_at as a plain timestamp in the session's zone, as Spark returns it.
PREPARE_CORPUS_SQL = "SELECT line_id, corpus, line_no, text, ingested_at::TIMESTAMP AS ingested_at FROM corpus_lines"


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_input(spark, corpus_lines(spark, tables_dir), "line_id")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with one copy of each line."""
    return terms.one_copy(spread_by_size(spark, corpus_lines(spark, tables_dir), "line_id"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence of the corpus: line_id, line_part, pos, word."""
    return ops.tokenize(_rows(spark, tables_dir))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as documents, one per text line: line_id, corpus, line_part, document."""
    return ops.read_documents(_rows(spark, tables_dir))


def document_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word within each line_id: line_id, word, n."""
    return ops.document_term_counts(_rows(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus-wide word counts (word, n), published as a table."""
    return write_table(spark, ops.word_count(_rows(spark, tables_dir)), "word_count", "word_counts")


def word_count_salted(spark: SparkSession, tables_dir: str, buckets: int = 8, seed: int = 42) -> DataFrame:
    """Corpus-wide word counts through ``buckets`` seeded random buckets."""
    return ops.word_count_salted(_rows(spark, tables_dir), buckets, seed)


def word_count_partitioned(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Corpus-wide word counts, counted within each of ``partitions`` partitions first."""
    return ops.word_count_partitioned(_rows(spark, tables_dir), partitions)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: vocabulary_size, the number of distinct words of the corpus."""
    return ops.vocabulary_size(ops.word_count(_rows(spark, tables_dir)))


def avg_distinct_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: avg_length, the mean UTF-16 length of the distinct words, each word
    counted once whatever its frequency."""
    return ops.avg_distinct_word_length(ops.word_count(_rows(spark, tables_dir)))


def prepare_corpus(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """The corpus rows, unchanged, spread evenly over ``partitions`` partitions (by
    default over the cluster's cores if the table is read by fewer tasks) and kept in memory and on local disk for the jobs
    that follow; the caller unpersists the result when done."""
    rows = corpus_lines(spark, tables_dir) if partitions else _rows(spark, tables_dir)
    return ops.prepare_corpus(rows, partitions)


def word_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-16 length of every distinct word: word, word_length."""
    return ops.word_lengths(ops.word_count(_rows(spark, tables_dir)))


def text_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus program: publishes the word counts (word, n) as a table, then returns
    n_rows, n_tokens, vocabulary_size and avg_distinct_word_length computed from it."""
    rows = _rows(spark, tables_dir)
    counts = write_table(spark, ops.word_count(rows), "text_statistics", "word_counts")
    return ops.text_statistics(rows, counts)


def word_count_by_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts within each corpus file: corpus, word, n."""
    return ops.word_count_by_corpus(_rows(spark, tables_dir))


def corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus file: n_rows, n_tokens, vocabulary_size, avg_distinct_word_length."""
    return ops.corpus_vocabulary(_rows(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words with rank, count and share. The word counts are
    stored once in the checkpoint folder, so the corpus is tokenized once for both
    the top k and the total."""
    return ops.top_words(materialize(spark, ops.word_count(_rows(spark, tables_dir))), k)


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words and occurrences per word length."""
    return ops.word_length_histogram(ops.word_count(_rows(spark, tables_dir)))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line_id: corpus, n_copies, n_tokens, n_distinct."""
    return ops.document_token_counts(_rows(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct word estimate per corpus file and overall (corpus null)."""
    return ops.approx_vocabulary_size(_rows(spark, tables_dir))


def find_phrases(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` word pairs that follow each other far more often than chance: rank,
    first_word, second_word, n, score (log-likelihood ratio). Copies of a line count once."""
    documents = ops.read_documents(_lines(spark, tables_dir))
    return terms.phrases(spark, terms.word_pairs(documents), k)


def distinctive_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every corpus file the ``k`` words that set it apart from the others: corpus, rank,
    word, n, n_files, score. Copies of a line count once."""
    return terms.distinctive_words(terms.file_term_scores(spark, _lines(spark, tables_dir)), k)


def trending_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """For every week the ``k`` words whose use in newly loaded text rose most against the
    week before: week, rank, word, n, n_before, score. Copies of a line count once."""
    return terms.trending_words(spark, _lines(spark, tables_dir), k)


def find_misspellings(spark: SparkSession, tables_dir: str, min_length: int = 4, ratio: int = 100) -> DataFrame:
    """Rare words that are probably slips for a far more frequent one: word, n, suggestion,
    suggestion_n. Copies of a line count once."""
    counts = ops.word_count(_lines(spark, tables_dir))
    return terms.misspellings(spark, counts, min_length, ratio)


def search_corpus(
    spark: SparkSession,
    tables_dir: str,
    queries: Sequence[str] = ("which can be there", "zen gor qua", "naïve 数据"),
    k: int = 10,
) -> DataFrame:
    """Index the corpus in a new folder and return the ``k`` best lines for each query: query,
    rank, line_id, corpus, score. ``search.search`` answers further queries from the folder."""
    folder = run_dir(spark, "search_index")
    search.write_index(_lines(spark, tables_dir), folder)
    return search.search(spark, folder, queries, k)
