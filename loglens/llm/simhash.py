"""Near duplicates by SimHash, found with a meet-in-the-middle search.

A text's fingerprint has a bit for each of 64 positions: the majority of that bit
over the hashes of all its word shingles.  To find fingerprints that differ in few
bits, each distinct one is sent to every value within half that distance.  Two
close fingerprints then meet at a value between them, and whatever meets is close,
so linking neighbours at each value loses no link.  A value has at most as many
visitors as there are values around it, however many documents are alike.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import map_texts, rows_with_text, stored, words
from loglens.llm.components import connected_components

BITS = 64
#: Shingles of a text that are hashed at a time.
_BLOCK = 1 << 16


def fingerprint(text: bytes, size: int = 3, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit number.

    Shingles are runs of ``size`` words joined by blanks, repeats included, hashed
    with XXH64.  A shorter text is one shingle; one without words gives 0.
    """
    tokens = words(text)
    if not tokens:
        return 0
    size = min(size, len(tokens))
    shingles = map(b" ".join, zip(*(islice(tokens, i, None) for i in range(size))))
    total, digest = np.zeros(BITS, np.int64), xxhash.xxh64_digest
    while block := b"".join([digest(s, seed) for s in islice(shingles, _BLOCK)]):
        total += np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(tokens) - size + 1).tobytes(), "big", signed=True)


def _ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits, as signed numbers."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_pairs(values: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of a long column at most ``distance`` bits apart.

    Pairs with others between them may come as a chain of links through those.
    ``values`` must be distinct and ``distance`` even.
    """
    if distance % 2:
        raise ValueError("distance must be even: half of it is searched from either side")
    value = F.col(values.columns[0])
    sent = values.select(value.alias("b"), F.explode(F.array(*map(F.lit, _ball(distance // 2)))).alias("mask"))
    met = sent.select("b", F.col("b").bitwiseXOR(F.col("mask")).alias("at")).withColumn(
        "a", F.lag("b").over(Window.partitionBy("at").orderBy("b")))
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b").distinct()


def simhash_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 3,
                   distance: int = 2) -> DataFrame:
    """Components of documents whose fingerprints differ in at most ``distance`` bits.

    Returns a row for each input row: ``doc`` (a struct of the input columns
    without the text), ``fingerprint`` (a long) and ``component_id`` (the smallest
    document id that can be reached).  Null, empty and blank texts have fingerprint
    0 and are linked like any other.  ``component_id`` is null if no row of the
    component has an id.
    """
    def make():
        return lambda texts: [pa.array([fingerprint(t, size) for t in texts], pa.int64())]

    marked = stored(map_texts(rows_with_text(docs, text, keep_text=False).drop("row"), make, "fingerprint long"),
                    "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min(F.col("doc")[doc_id]).alias("first")), "classes")
    parts = connected_components(close_pairs(classes.select("fingerprint"), distance))
    placed = classes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = placed.join(placed.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc", "fingerprint", "component_id")
