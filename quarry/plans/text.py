"""Jobs over a corpus of text lines: word counts, frequent words, and rewriting skewed
compressed inputs as evenly sized files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import WORD_SEPARATORS, words
from quarry.operators.heavy_hitters import frequent_items
from quarry.operators.materialize import publish
from quarry.session import new_work_path
from quarry.sources import sinks
from quarry.sources.readers import read_lines_table, read_text_files

TABLE = "corpus_lines"


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines_table(spark, data_dir, TABLE)


def load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every plain or gzip text file in ``folder``."""
    return read_text_files(spark, folder)


def tokens(lines: DataFrame, separators: str = WORD_SEPARATORS) -> DataFrame:
    """One row per lower-cased token of every line."""
    return lines.select(F.explode(words(F.col("line"), separators)).alias("word"))


def word_count(lines: DataFrame, separators: str = WORD_SEPARATORS) -> DataFrame:
    """Occurrences of every distinct lower-cased word. Counts are combined inside each
    task before the shuffle, so frequent words cost one row per task."""
    return tokens(lines, separators).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def write_word_counts(counts: DataFrame, out: str) -> None:
    """Text lines 'word count', sorted by word (a range-partitioned sort)."""
    sinks.write_lines(counts.orderBy("word"), out, F.format_string("%s %d", "word", "count"))


def run_word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Also written as text lines."""
    return publish(word_count(load(spark, data_dir)), "word-count", out, write_word_counts)


def run_word_count_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Word counts of a folder of plain or gzip text files."""
    return publish(word_count(load_files(spark, folder)), "word-count", out, write_word_counts)


# Tokens as in the job: ASCII punctuation and ASCII white space separate words. 'İ' is
# spelled out as 'i' + U+0307 (its full lower-case mapping) and a final capital sigma
# becomes 'ς', as the JVM's lower-casing does.
WORD_COUNT_SQL = """
WITH t AS (
  SELECT unnest(regexp_split_to_array(line, '[!-/:-@\\[-`{-~ \\t\\n\\r\\v\\f]+')) AS tok
  FROM corpus_lines),
w AS (
  SELECT CASE WHEN length(tok) > 1 AND suffix(tok, 'Σ')
              THEN regexp_replace(lower(replace(tok, 'İ', 'i' || chr(775))), 'σ$', 'ς')
              ELSE lower(replace(tok, 'İ', 'i' || chr(775))) END AS word
  FROM t WHERE length(tok) > 0)
SELECT word, count(*) AS count FROM w GROUP BY word
"""


def approx_top_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Words whose share of all tokens is at least ``support``, with estimated counts,
    from one pass of bounded-memory summaries (see :mod:`quarry.operators.heavy_hitters`)."""
    found = frequent_items(tokens(lines), "word", support)
    return found.select(F.col("item").alias("word"), F.col("weight").alias("count"))


def run_approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    return approx_top_words(load(spark, data_dir), support)


def rebalance_files(lines: DataFrame, out: str, n: int, compression: str = "gzip") -> None:
    """Rewrite the lines as ``n`` compressed text files of about equal size.

    Gzip files cannot be split, so a folder of very uneven files is read by tasks of
    very uneven length. A round-robin repartition deals the lines out evenly; Spark
    sorts each input partition before dealing so that a retried task sends every
    line to the same place. Every line is kept as it is, empty ones included.
    """
    (lines.select(F.col("line").alias("value")).repartition(n)
          .write.mode("overwrite").option("compression", compression).option("lineSep", "\n")
          .text(out))


def run_rebalance_files(spark: SparkSession, data_dir: str, n: int = 8, out: str | None = None) -> DataFrame:
    """Rebalance the corpus into ``n`` files and return the lines read back from them."""
    out = out or new_work_path(spark, "rebalanced")
    rebalance_files(load(spark, data_dir), out, n)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


REBALANCE_FILES_SQL = "SELECT line FROM corpus_lines"
