"""Approximate nearest neighbours by cross-polytope hashing.

Sign flips and fast Hadamard transforms rotate each unit vector pseudo-randomly to
find its nearest signed axis.  Two rotations, so two axes, name its bucket in each
of several tables, and a query looks into its nearest buckets of each table.
Vectors and queries meet by first axis, in blocks of bounded size.  There, exact
cosines are taken within equal buckets only, and the best few of each block go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import stored

TABLES, PROBES = 12, 512
#: Nearest axes of the first and of the second rotation that make up the probed buckets.
REACH = 24, 48
#: Most vectors, and most queries, of a first axis that meet in one block, on average.
BLOCK = 1_024


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and a Hadamard transform; the width is a power of two."""
    out = vectors
    for flip in signs:
        out, half = out * flip, 1
        while half < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(out.shape)
            half *= 2
    return out


def axis_scores(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """How near each vector, once rotated, is to every signed axis; larger is nearer."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    signs = np.random.default_rng(rotation).choice([-1.0, 1.0], (3, width))
    turned = rotate(np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))), signs)
    return np.concatenate([turned, -turned], 1)


def nearest_buckets(vectors: np.ndarray, table: int, probes: int) -> tuple[np.ndarray, np.ndarray]:
    """First and second axis of the buckets nearest to each vector, nearest first."""
    scores = [axis_scores(vectors, 2 * table + i) for i in range(2)]
    if probes == 1:
        return tuple(x.argmax(1)[:, None] for x in scores)
    axes = [np.argsort(-x, axis=1, kind="stable")[:, :reach] for x, reach in zip(scores, REACH)]
    first, second = (np.take_along_axis(x, a, 1) for x, a in zip(scores, axes))
    both = (first[:, :, None] + second[:, None, :]).reshape(len(vectors), -1)
    best = np.argsort(-both, axis=1, kind="stable")[:, :probes]
    return np.take_along_axis(axes[0], best // second.shape[1], 1), np.take_along_axis(axes[1], best % second.shape[1], 1)


def usable_vectors(table: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and its ``length`` for rows that have a direction.

    Rows without an id or vector, with null or non-finite components or all zeros
    take no part.
    """
    rows = table.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where("id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0))
            .withColumn("length", F.size("vector")))


def _filed(rows: DataFrame, probes: int, tables: int) -> DataFrame:
    """A row for each vector, table and first axis, with the second axes of its buckets there."""
    def run(batches):
        for whole in batches:
            lengths = whole.column("length").to_numpy()
            for length in np.unique(lengths):
                alike = whole.filter(pa.array(lengths == length))
                for start in range(0, len(alike), 1_000):
                    batch = alike.slice(start, 1_000)
                    vectors = batch.column("vector").flatten().to_numpy().reshape(len(batch), length)
                    for table in range(tables):
                        first, second = nearest_buckets(vectors, table, probes)
                        row = np.repeat(np.arange(len(batch)), first.shape[1])
                        order = np.lexsort((first.ravel(), row))
                        row, first, second = row[order], first.ravel()[order], second.ravel()[order]
                        starts = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (first[1:] != first[:-1])))
                        offsets = pa.array(np.append(starts, len(row)), pa.int32())
                        filed = batch.take(pa.array(row[starts]))
                        yield pa.RecordBatch.from_arrays(
                            [*filed.columns, pa.array(np.full(len(starts), table), pa.int32()),
                             pa.array(first[starts], pa.int32()),
                             pa.ListArray.from_arrays(offsets, pa.array(second, pa.int32()))],
                            names=[*filed.schema.names, "table", "axis", "cells"])

    return rows.select("id", "vector", "length").mapInArrow(
        run, "id long, vector array<double>, length int, table int, axis int, cells array<int>")


def _best_in_block(vectors: pa.Table, queries: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, ids and cosines of the ``k`` nearest vectors in the buckets that each query names."""
    def unpack(table):
        values = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        cells = table["cells"].combine_chunks()
        return table["id"].to_numpy(), values, np.repeat(np.arange(len(table)), cells.value_lengths()), cells.flatten().to_numpy()

    vectors = vectors.sort_by("id")
    (ids, v, row, cell), (query_ids, q, query, wanted) = unpack(vectors), unpack(queries)
    # One summation order for every pair, so that equal vectors tie exactly.
    norm, query_norm = (np.sqrt(np.einsum("id,id->i", x, x)) for x in (v, q))
    scores = np.full((len(q), len(v)), -np.inf)
    for c in np.intersect1d(cell, wanted):
        i, j = query[wanted == c], row[cell == c]
        scores[np.ix_(i, j)] = np.einsum("qd,vd->qv", q[i], v[j]) / np.multiply.outer(query_norm[i], norm[j])
    ids, first = np.unique(ids, return_index=True)
    scores = np.maximum.reduceat(scores, first, axis=1)
    scores[query_ids[:, None] == ids] = -np.inf
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k] if len(ids) > k else -np.inf
    i, j = np.nonzero((scores >= least) & (scores > -np.inf))
    order = np.lexsort((j, -scores[i, j], i))
    i, j = i[order], j[order]
    top = np.arange(len(i)) - np.searchsorted(i, i) < k
    return query_ids[i[top]], ids[j[top]], scores[i[top], j[top]]


def _meet(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Best ``k`` candidates of each query in each block."""
    slot = ["length", "table", "axis"]

    def parts(filed: DataFrame, name: str) -> DataFrame:
        return stored(filed.groupBy(*slot).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name)), "slots")

    # Slots without a vector or without a query drop out here.
    blocks = parts(index, "parts").join(parts(probes, "query_parts"), slot)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    left = index.join(blocks, slot).withColumn("part", own("parts")).withColumn("query_part", every("query_parts"))
    right = probes.join(blocks, slot).withColumn("query_part", own("query_parts")).withColumn("part", every("parts"))

    def best(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = _best_in_block(vectors, queries, k) if len(vectors) and len(queries) else ([], [], [])
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64())})

    keys, columns = [*slot, "part", "query_part"], ["id", "vector", "cells"]
    return left.select(*keys, *columns).groupBy(*keys).cogroup(right.select(*keys, *columns).groupBy(*keys)).applyInArrow(
        best, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def nearest_neighbours(table: DataFrame, queries: Column, k: int = 5, vector_id: str = "vec_id",
                       vector: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest other rows by cosine of every row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest
    first and ties to the smaller id.  Vectors of different lengths have no cosine
    and are not compared.  Rows that share an id count once, with the nearer
    vector.  A query whose probed buckets hold fewer than ``k`` others is compared
    with every vector.
    """
    rows = stored(usable_vectors(table, vector_id, vector), "vectors")
    asked = rows.where(F.expr("true") if queries is None else queries)
    index = stored(_filed(rows, 1, tables), "index")
    found = stored(_meet(index, stored(_filed(asked, probes, tables), "probes"), k), "candidates")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    short = stored(asked.join(enough, "id", "left_anti"), "short")
    if not short.isEmpty():
        one_bucket = lambda df: df.withColumns(
            {"table": F.lit(0), "axis": F.lit(0), "cells": F.array(F.lit(0))})
        more = _meet(one_bucket(rows), one_bucket(short), k)
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
