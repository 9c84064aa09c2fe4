"""Word frequency: tokens, counts, stop-word and length filters, top-k.

Counting is one ``groupBy(word)`` with map-side partial aggregation, so very
frequent words ("the") are combined inside each task before the shuffle.
Filters on the word (stop words, long words) are evaluated on distinct words
or pushed below the aggregate by Catalyst; top-k keeps the limit next to the
sort, which Spark runs as a per-partition top-k and a merge of k rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import has_long_word, tokens
from loglens.operators.reports import ranked_top
from loglens.sources.sinks import kept, write_parquet


def tokenize(lines: DataFrame, col: str = "value", keys: Iterable[str] = ("file_name", "line_no")) -> DataFrame:
    """One row per token occurrence: the key columns, ``position`` (1-based) and ``word``."""
    keys = list(keys)
    exploded = lines.select(*keys, F.posexplode(tokens(col)).alias("_pos", "word"))
    return exploded.select(*keys, (F.col("_pos") + 1).cast("int").alias("position"), "word")


def word_counts(words: DataFrame, col: str = "word") -> DataFrame:
    """Occurrences per distinct word."""
    return words.groupBy(F.col(col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word file, one entry per line, as a ``value`` column."""
    return spark.read.text(path)


def remove_stop_words(counts: DataFrame, stop_words: DataFrame | Iterable[str]) -> DataFrame:
    """Drop words equal to a lower-cased stop-list entry (no trimming).

    A Python list becomes an ``isin`` set.  A table is anti-joined; Spark
    broadcasts it when its size in bytes allows.
    """
    if not isinstance(stop_words, DataFrame):
        lowered = sorted({w.lower() for w in stop_words})
        return counts.where(~F.col("word").isin(lowered)) if lowered else counts
    stop = stop_words.select(F.lower(F.col("value")).alias("word")).where(
        F.col("word").isNotNull()).distinct()
    return counts.join(stop, "word", "left_anti")


def keywords(lines: DataFrame, stop_words: DataFrame | Iterable[str], k: int = 10,
             document: str = "file_name") -> DataFrame:
    """The ``k`` words that best set each document apart from the others.

    A word scores its count in the document times the logarithm of (all
    documents / documents that contain it).  Words of every document are left
    out; ties go to the smaller word.
    """
    counts = remove_stop_words(
        tokenize(lines, keys=[document]).groupBy(document, "word").agg(F.count("*").alias("count")), stop_words)
    documents = counts.select(F.count_distinct(document)).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("books")).where(F.col("books") < documents)
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("count") * F.log(F.lit(documents) / F.col("books")), 6))
    order = Window.partitionBy(document).orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(document, "rank", "word", "count", "books", "score"))


def word_index(lines: DataFrame, stop_words: DataFrame | Iterable[str]) -> DataFrame:
    """For every word and file, how often it occurs there and on which lines.

    Occurrences are counted per line first, so only ``line_nos``, which has each line
    once and in order, grows with a file.
    """
    found = remove_stop_words(tokenize(lines).select("word", "file_name", "line_no"), stop_words)
    by_line = found.groupBy("word", "file_name", "line_no").agg(F.count("*").alias("count"))
    return by_line.groupBy("word", "file_name").agg(
        F.sum("count").alias("count"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def write_word_index(index: DataFrame, path: str) -> str:
    """Store a word index in the order of its words, so that a search opens few of its parts."""
    order = ["word", "file_name"]
    return write_parquet(index.repartitionByRange(*order).sortWithinPartitions(*order), path)


def look_up(index: DataFrame, word: str) -> DataFrame:
    """Files and lines with ``word``, in any case, from a stored word index.

    The Parquet reader skips all row groups whose range of words does not include it.
    """
    return index.where(F.col("word") == F.lower(F.lit(word)))


def keep_long_words(counts: DataFrame, min_run: int = 6) -> DataFrame:
    """Keep words holding a bounded run of ``min_run`` or more ASCII word characters."""
    return counts.where(has_long_word("word", min_run))


def top_words(lines: DataFrame, stop_words: DataFrame | Iterable[str], k: int = 100,
              col: str = "value") -> DataFrame:
    """The ``k`` most frequent words after stop-word removal: rank, word, count."""
    counts = remove_stop_words(word_counts(tokenize(lines, col, keys=())), stop_words)
    return ranked_top(counts, "word", k)


def top_long_words(lines: DataFrame, k: int = 100, min_run: int = 6, col: str = "value") -> DataFrame:
    """The ``k`` most frequent long words (stop words are kept): rank, word, count."""
    counts = keep_long_words(word_counts(tokenize(lines, col, keys=())), min_run)
    return ranked_top(counts, "word", k)


def word_pairs(lines: DataFrame, stop_words: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pairs of neighbouring words that are most clearly no coincidence.

    ``score`` is the log-likelihood ratio of the pair's count against independent
    words, rounded to three decimals.  Pairs seen once, pairs rarer than by chance and
    pairs with a stop word are left out, but count in the totals.
    """
    found = lines.select(tokens("value").alias("words")).where(F.size("words") > 1)
    neighbours = F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1).alias("first_word"),
                              F.slice("words", F.lit(2), F.size("words") - 1).alias("second_word"))
    pairs = kept(found.select(F.explode(neighbours).alias("p")).groupBy("p.first_word", "p.second_word").agg(
        F.count("*").alias("count")), "word-pairs")
    total = pairs.agg(F.sum("count")).first()[0] or 0
    sides = [pairs.groupBy(c).agg(F.sum("count").cast("double").alias(name))
             for c, name in (("first_word", "_a"), ("second_word", "_b"))]
    named = pairs.where("count > 1")
    for c in ("first_word", "second_word"):
        named = remove_stop_words(named.withColumn("word", F.col(c)), stop_words).drop("word")
    n, a, b, whole = F.col("count").cast("double"), F.col("_a"), F.col("_b"), F.lit(float(total))
    cases = [(n, a * b), (a - n, a * (whole - b)), (b - n, (whole - a) * b), (whole - a - b + n, (whole - a) * (whole - b))]
    score = 2 * sum((F.when(seen > 0, seen * F.log(seen * whole / chance)).otherwise(0.0) for seen, chance in cases), F.lit(0.0))
    order = [F.desc("score"), F.col("first_word"), F.col("second_word")]
    best = named.join(sides[0], "first_word").join(sides[1], "second_word").where(n * whole > a * b).select(
        "first_word", "second_word", "count", F.round(score, 3).alias("score")).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *best.columns)
