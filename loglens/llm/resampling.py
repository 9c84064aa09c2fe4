"""Drawing documents that resemble a target text collection.

Texts are described by how often their n-grams fall into hash buckets.  A bucket
that is commoner in the target than in the corpus has a positive gain, and a
document's weight is the mean gain of its n-grams.  Adding Gumbel noise and taking
the highest scores draws documents without replacement in proportion to their
weights.  N-grams come from one overlapping regex scan over the words.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import letter_words, map_texts, rows_with_text, stored
from loglens.operators.ranking import dense_rank_within


def gram_pattern(longest: int) -> regex.Pattern:
    """At each word behind a single blank: the word and up to ``longest`` - 1 words after it.

    The match itself is only the blank; the words stand in groups of a lookahead,
    so that the scan finds the next word however far the n-gram reaches.
    """
    return regex.compile(rb" (?=([^ ]++)" + rb"( [^ ]++)?+" * (longest - 1) + rb")")


def gram_buckets(text: bytes, pattern: regex.Pattern, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every n-gram: its checksum modulo ``buckets``."""
    plain, found, crc = b" " + b" ".join(letter_words(text)), [], zlib.crc32
    add, count = found.append, 0
    for match in pattern.finditer(plain, overlapped=True):
        code, count = 0, count + 1
        for part in match.groups():
            if part is None:
                break
            code = crc(part, code)  # the checksum goes on from the shorter n-gram
            add(code)
    return count, (np.array(found, np.uint32) % buckets).astype(np.uint32)


def _bucketed(docs: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def make():
        pattern = gram_pattern(longest)

        def describe(texts: list[bytes]) -> list[pa.Array]:
            rows = [gram_buckets(t, pattern, buckets) for t in texts]
            return [pa.array([n for n, _ in rows], pa.int64()), pa.array([len(b) for _, b in rows], pa.int64()),
                    pa.array([b.astype(kind).tobytes() for _, b in rows], pa.binary())]
        return describe
    return map_texts(rows_with_text(docs, text, keep_text=False).drop("row"), make,
                     "n_words long, n_features long, grams binary")


def _bucket_counts(described: DataFrame, buckets: int) -> np.ndarray:
    """N-grams in each bucket; every task sends one sum for each bucket."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for grams in batch.column(0):
                total += np.bincount(np.frombuffer(grams.as_buffer(), kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = described.select("grams").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the smoothed shares of each bucket in target and corpus."""
    size = len(corpus)
    s_all, t_all = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of seed and document id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc")[doc_id].cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / float(1 << 32))))


def resample_to_target(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id",
                       target_text: str = "text", percent: int = 25, least_words: int = 20, longest: int = 2,
                       buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, likelier ones more often.

    Returns a row for each input row, drawn or not: ``doc`` (a struct of the input
    columns without the text), ``n_features`` (n-grams of up to ``longest`` words,
    repeats included), ``weight`` (their mean gain, rounded down; 0 without any),
    ``score`` (weight and noise) and ``rank`` from 1 (null if not drawn).  Equal
    scores go by the smaller id, rows without one last.  Null texts have no words.
    """
    described = stored(_bucketed(docs, text, longest, buckets), "grams")
    gains = bucket_gains(_bucket_counts(described, buckets),
                         _bucket_counts(_bucketed(target, target_text, longest, buckets), buckets))
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32
    names = ["doc", "n_words", "n_features"]
    schema = described.select(*names).withColumn("weight", F.lit(0).cast("long")).schema

    def weigh(batches):
        for batch in batches:
            sums = [int(gains[np.frombuffer(g.as_buffer(), kind)].sum()) for g in batch.column("grams")]
            weight = [s // max(n, 1) for s, n in zip(sums, batch.column("n_features").to_pylist())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(weight, pa.int64())],
                                             names=[*names, "weight"])

    scored = stored(described.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + _noise(doc_id, seed))
                    .withColumn("tie", F.monotonically_increasing_id()), "scores")
    able = F.col("n_words") >= least_words
    drawn = percent * scored.where(able).count() // 100
    order = [F.desc("score"), F.col("doc")[doc_id].asc_nulls_last(), F.col("tie")]
    ranked = dense_rank_within(scored.where(able), [], order, "place", "bigint")
    out = ["doc", "n_features", "weight", "score"]
    return ranked.select(*out, F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")).union(
        scored.where(~able).select(*out, F.lit(None).cast("bigint")))
