"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic examples are certain; everything else is unlabelled and may be toxic
too.  The classifier therefore minimises the non-negative positive-unlabelled
risk: the loss of unlabelled text taken as clean, less the share that toxic
text contributes to it at the class prior, never below zero.  Features are
runs of bytes within the lower-cased text, so stems are found in any language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import map_texts, rows_with_text

GRAM = 5
#: Bytes of text handled at a time; their features take some sixty times as much memory.
BATCH_BYTES = 1_000_000
BUCKETS = 1 << 22
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)
#: Lower-case letters; every ASCII character that is neither letter nor digit is a blank.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
                  for c in range(256)], np.uint8)


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash bucket and place of every run of ``GRAM`` bytes, and where each text ends.

    Each text gets a blank in front and enough blanks behind it that no run
    spans two texts' words.
    """
    pad = b" " * GRAM
    data = _FOLD[np.frombuffer(b" " + (pad + b" ").join(texts) + pad, np.uint8)]
    # Runs of blanks become one, so that layout does not change the features.
    ends = np.cumsum([len(t) + GRAM + 1 for t in texts])
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    places = np.flatnonzero(keep)
    data = data[places].astype(np.uint32)
    code = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
    for i in range(GRAM):
        code += data[i:i + len(code)] * _FACTORS[i]
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return code >> np.uint32(10), places[:len(code)], ends


def _present(texts: list[bytes], slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; ``slots`` maps buckets to features from 1, 0 being none."""
    feature, places, ends = text_features(texts)
    if slots is not None:
        feature = slots[feature]
        found = np.flatnonzero(feature)
        feature, places = feature[found], places[found]
    owner = np.searchsorted(ends, places, "right")
    pairs = np.unique(owner.astype(np.int64) << 32 | feature)
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass
class ToxicityModel:
    """Buckets of the chosen features, their weights, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scorer(self):
        slots = np.zeros(BUCKETS, np.int32)
        slots[self.buckets] = np.arange(1, len(self.buckets) + 1)

        def score(texts: list[bytes]) -> np.ndarray:
            owner, feature = _present(texts, slots)
            total = np.bincount(owner, self.weights[feature - 1], len(texts)) + self.intercept
            return 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return score


def fit_non_negative_pu(positive: list[np.ndarray], unlabelled: list[np.ndarray], features: int,
                        prior: float, steps: int = 400, rate: float = 0.05,
                        decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic weights and intercept that minimise the non-negative PU risk.

    Examples are arrays of present features.  Where the risk of the clean class
    would turn negative, the step goes against it, which undoes overfitting.
    """
    def table(rows):
        feature = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
        return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), feature

    (pi, pf), (ui, uf) = table(positive), table(unlabelled)
    weights = np.zeros(features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def outputs(owner, feature, count):
        total = np.bincount(owner, weights[feature], count) + weights[-1]
        return total, 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def gradient(owner, feature, slope):
        return np.append(np.bincount(feature, slope[owner], features), slope.sum()) / len(slope)

    for step in range(1, steps + 1):
        total_p, prob_p = outputs(pi, pf, len(positive))
        total_u, prob_u = outputs(ui, uf, len(unlabelled))
        clean_risk = np.logaddexp(0, total_u).mean() - prior * np.logaddexp(0, total_p).mean()
        clean = gradient(ui, uf, prob_u) - prior * gradient(pi, pf, prob_p)
        slope = prior * gradient(pi, pf, prob_p - 1) + clean if clean_risk >= 0 else -clean
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   toxic: str = "toxic", max_toxic: int = 5_000, max_unlabelled: int = 20_000,
                   max_features: int = 4_096, prior: float | None = None) -> ToxicityModel | None:
    """Train on at most ``max_toxic`` toxic and ``max_unlabelled`` other documents.

    Both are hash samples of all rows, so every part of the table can take part.
    ``prior`` is the share of toxic text; if not given, it is the share among
    the labelled rows.  Returns None when there is no toxic example.
    """
    marks = labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isNotNull()).groupBy(
        F.col(doc_id).alias("id")).agg(F.max(toxic).alias("toxic"))
    counts = marks.agg(F.count("*"), F.sum("toxic")).first()
    if not counts[1]:
        return None
    prior = min(max(prior or counts[1] / counts[0], 1e-4), 0.5)
    order = F.pmod(F.xxhash64(F.col("id"), F.lit(11)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    ids = docs.select(F.col(doc_id).alias("id"))
    rows = ids.count()
    chosen = (marks.where(F.col("toxic") == 1).where(order < max_toxic / counts[1])
              .select("id", F.lit(True).alias("positive"))
              .union(ids.where("id is not null").where(order < max_unlabelled / max(rows, 1)).distinct()
                     .select("id", F.lit(False))))
    texts = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body"))
             .join(F.broadcast(chosen), "id").select("positive", "body"))

    def make():
        def features(batch: list[bytes]) -> list[pa.Array]:
            owner, feature = _present(batch)
            ends = np.searchsorted(owner, np.arange(len(batch) + 1))
            return [pa.array([feature[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])],
                             pa.binary())]
        return features

    # Two passes keep the driver small: counts choose the features, then only those are collected.
    seen = map_texts(texts, make, "features binary", batch_bytes=BATCH_BYTES)
    sums = seen.mapInArrow(_document_frequencies, "positive boolean, bucket int, n long").groupBy(
        "bucket").agg(F.sum(F.when(F.col("positive"), F.col("n")).otherwise(0)).alias("p"),
                      F.sum(F.when(~F.col("positive"), F.col("n")).otherwise(0)).alias("u"))
    size = chosen.groupBy("positive").count().collect()
    n = {r[0]: r[1] for r in size}
    n_p, n_u = n.get(True, 0), n.get(False, 0)
    if not n_p or not n_u:
        return None
    share_p, share_u = F.col("p") / n_p, F.col("u") / n_u
    lift = (share_p - share_u) / F.sqrt((share_p + 1 / n_p) / n_p + (share_u + 1 / n_u) / n_u)
    best = (sums.where("p >= 3").where(share_p > 2.5 * share_u).orderBy(F.desc(lift), "bucket")
            .limit(max_features).select("bucket").collect())
    buckets = np.array(sorted(r[0] for r in best), np.int64)
    if not len(buckets):
        return None

    def pick():
        own = np.zeros(BUCKETS, np.int32)
        own[buckets] = np.arange(1, len(buckets) + 1)

        def features(batch: list[bytes]) -> list[pa.Array]:
            owner, feature = _present(batch, own)
            ends = np.searchsorted(owner, np.arange(len(batch) + 1))
            return [pa.array([(feature[a:b] - 1).astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])],
                             pa.binary())]
        return features

    rows = map_texts(texts, pick, "features binary", batch_bytes=BATCH_BYTES).collect()
    group = {side: [np.frombuffer(r[1], np.int32) for r in rows if r[0] == side] for side in (True, False)}
    weights, intercept = fit_non_negative_pu(group[True], group[False], len(buckets), prior)
    return ToxicityModel(buckets, weights, intercept)


def _document_frequencies(batches):
    """Documents per feature and side, summed over each batch."""
    for batch in batches:
        side = np.array(batch.column("positive").to_pylist(), bool)
        for value in (True, False):
            rows = [np.frombuffer(x.as_buffer(), np.int32) for x, s in zip(batch.column("features"), side)
                    if s == value]
            bucket, count = np.unique(np.concatenate([*rows, np.empty(0, np.int32)]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(bucket), value)), pa.array(bucket, pa.int32()), pa.array(count, pa.int64())],
                names=["positive", "bucket", "n"])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text",
                   keep_text: bool = False) -> DataFrame:
    """Columns ``doc`` (a struct of the input columns) and ``score`` from 0 to 1.

    Every whole text is scored, null and empty ones too; without a model the
    score is 0.  Repeated rows get equal scores.
    """
    rows = rows_with_text(docs, text, keep_text).drop("row")

    def make():
        score = model.scorer() if model else lambda texts: np.zeros(len(texts))
        return lambda texts: [pa.array(score(texts), pa.float64())]
    return map_texts(rows, make, "score double", text, BATCH_BYTES)


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, text: str = "text",
               threshold: float = 0.7) -> DataFrame:
    """The input without the documents whose score reaches ``threshold``."""
    return score_toxicity(docs, model, text, keep_text=True).where(F.col("score") < threshold).select("doc.*")
