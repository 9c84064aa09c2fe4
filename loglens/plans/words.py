"""Named word-frequency jobs over a corpus folder.

Every function takes ``(spark, data_dir)`` and reads ``corpus_lines`` (and
``stop_words``).  The two top-k jobs also save their report as one CSV file
with a ``word,count`` header in rank order, and return the report read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators import words as wd
from loglens.session import scratch_path
from loglens.sources.lines import read_table
from loglens.sources.sinks import write_report_csv


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.tokenize(corpus_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.word_counts(wd.tokenize(corpus_lines(spark, data_dir), keys=()))


def content_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.remove_stop_words(word_counts(spark, data_dir), stop_words(spark, data_dir))


def long_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.keep_long_words(word_counts(spark, data_dir))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten words that set each book apart from the others."""
    return wd.keywords(corpus_lines(spark, data_dir), stop_words(spark, data_dir))


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred pairs of neighbouring words that belong together most clearly."""
    return wd.word_pairs(corpus_lines(spark, data_dir), stop_words(spark, data_dir))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a search index of the corpus and return it: for every word, its books and lines."""
    index = wd.word_index(corpus_lines(spark, data_dir), stop_words(spark, data_dir))
    return spark.read.schema(index.schema).parquet(wd.write_word_index(index, scratch_path(spark, "word-index")))


def save_word_report(spark: SparkSession, ranked: DataFrame, path: str) -> DataFrame:
    """Write ``word,count`` rows in rank order as one CSV file; return them read back with rank."""
    order = [F.col("count").desc(), F.col("word").asc()]
    write_report_csv(ranked.select("word", "count"), path, order_by=order)
    report = (spark.read.schema("word string, count bigint").option("header", True)
              .option("escape", '"').csv(path))
    order = Window.orderBy(*order)
    return report.select(F.row_number().over(order).cast("int").alias("rank"), "word", "count")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = wd.top_words(corpus_lines(spark, data_dir), stop_words(spark, data_dir), k=100)
    return save_word_report(spark, ranked, scratch_path(spark, "top_words"))


def top_long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = wd.top_long_words(corpus_lines(spark, data_dir), k=100)
    return save_word_report(spark, ranked, scratch_path(spark, "top_long_words"))


def top_words_of_files(spark: SparkSession, paths: str | list[str], stop_file: str, report: str,
                       k: int = 100) -> DataFrame:
    """Most frequent words of text files without those of a stop-word file, saved as one CSV file."""
    lines = spark.read.text(paths)
    return save_word_report(spark, wd.top_words(lines, wd.read_stop_words(spark, stop_file), k), report)
