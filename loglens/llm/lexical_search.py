"""Ranked search by words: exact best documents for each query.

Documents are first reduced to how often they hold words of the queries.  Each
task then builds short posting lists for some tens of thousands of documents at a
time and goes through a query's words from rare to common.  A document gets an
accumulator when one of its words comes up.  Once the remaining words together
cannot lift a new document to the score of the k-th best so far, no accumulators
are added, and only existing ones are updated.  Nothing that belongs to the best k
is lost, and common words cost little.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import letter_words, map_texts, stored

#: Bytes of query text that tasks hold at a time; more queries are searched in several rounds.
QUERY_BYTES = 8_000_000
#: Documents and entries of posting lists that a task ranks at a time.
BLOCK_DOCS, BLOCK_POSTINGS = 1 << 16, 1 << 22
_NO_ID = 2**63 - 1


def _query_blocks(queries: DataFrame, query_id: str, text: str) -> Iterator[dict[int | None, set[bytes]]]:
    """The words of each query, for a bounded part of all queries at a time."""
    rows = queries.select(F.col(query_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("body"))
    blocks = math.ceil((rows.agg(F.sum(F.length("body"))).first()[0] or 0) / QUERY_BYTES)
    for block in range(blocks):
        found: dict[int | None, set[bytes]] = {}
        for key, body in rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toLocalIterator():
            found.setdefault(key, set()).update(letter_words(bytes(body)))
        yield found


def _postings(docs: DataFrame, text: str, doc_id: str, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its id, number of words, and the queries' words in it with their counts."""
    def make():
        def count(texts: list[bytes]) -> list[pa.Array]:
            sizes, terms, times = [], [], []
            for body in texts:
                tokens = letter_words(body)
                found = Counter(tokens)
                held = [w for w in found if w in numbers]
                sizes.append(len(tokens))
                terms.append(np.array([numbers[w] for w in held], np.int32).tobytes())
                times.append(np.array([found[w] for w in held], np.int32).tobytes())
            return [pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()), pa.array(times, pa.binary())]
        return count

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text).alias("body"))
    return map_texts(rows, make, "n long, terms binary, times binary")


def _holders(postings: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the queries' words."""
    def run(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            held = b"".join(batch.column(0).to_pylist())
            total += np.bincount(np.frombuffer(held, np.int32), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    found = postings.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return counts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Document ids and sizes, then document, term and count of every posting, in bounded blocks."""
    rows, docs, size = [], 0, 0

    def block():
        ids, n = (np.concatenate([b.column(i).to_numpy() for b in rows]) for i in (0, 1))
        terms, times = ([x for b in rows for x in b.column(i).to_pylist()] for i in (2, 3))
        owner = np.repeat(np.arange(len(ids)), [len(t) // 4 for t in terms])
        return ids, n, owner, *(np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in (terms, times))

    for batch in batches:
        rows.append(batch)
        docs, size = docs + len(batch), size + batch.column(2).nbytes // 4
        if docs >= BLOCK_DOCS or size >= BLOCK_POSTINGS:
            yield block()
            rows, docs, size = [], 0, 0
    if docs:
        yield block()


def rank_block(words: list[tuple[int, np.ndarray, np.ndarray]], size: int, top: int, least: int) -> np.ndarray:
    """Scores of a block's documents; right for all that can be among the best ``top``.

    ``words`` holds, from rare to common, the most that a word adds to a score, the
    documents with it in ascending order and what it adds to each.  ``least`` is a
    score that a document must reach.
    """
    scores = np.zeros(size, np.int64)
    rest = sum(most for most, _, _ in words)
    held = None
    for most, docs, added in words:
        if held is None and rest < least:
            held = np.flatnonzero(scores)
        if held is None:
            scores[docs] += added
            now = scores[scores > 0]
            if len(now) >= top:
                least = max(least, int(np.partition(now, len(now) - top)[len(now) - top]))
        elif len(held) and len(docs):
            at = np.minimum(np.searchsorted(docs, held), len(docs) - 1)
            hit = docs[at] == held
            scores[held[hit]] += added[at[hit]]
        rest -= most
    return scores


def search(docs: DataFrame, queries: DataFrame, text: str = "text", doc_id: str = "doc_id",
           query_text: str = "text", query_id: str = "item_id", top: int = 50) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query.

    Returns the query's id under its own name, ``rank`` from 1, ``doc_id`` and
    ``score``.  All numbers are integers: a word weighs
    1000 ln((2N + 2) / (2 holders + 1)), rounded down, and adds that times its count,
    damped by repetition and by the document's length.  Equal scores go by the
    smaller document id; ids are whole numbers, null ones come last.  Queries with
    the same id count as one.  Null and blank texts have no words and match nothing.
    """
    spark, results = docs.sparkSession, []
    for block in _query_blocks(queries, query_id, query_text):
        numbers = {w: i for i, w in enumerate(sorted(set().union(*block.values())))}
        postings = stored(_postings(docs, text, doc_id, numbers), "postings")
        total, length = postings.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = _holders(postings, len(numbers))
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        wanted = [(key, sorted((numbers[w] for w in found), key=lambda i: (-weights[i], i)))
                  for key, found in block.items()]
        results.append(postings.mapInArrow(_ranker(wanted, weights, total, length, top),
                                           "item long, doc_id long, score long"))
    if not results:
        results = [spark.createDataFrame([], "item long, doc_id long, score long")]
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        F.col("item").alias(query_id), "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def _ranker(wanted: list[tuple[int | None, list[int]]], weights: np.ndarray, total: int, length: int, top: int):
    """A task's work: the best ``top`` of its own documents for every query."""
    def run(batches):
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in wanted]
        for ids, n, owner, term, times in _blocks(batches):
            damping = 50 + 50 * n * total // max(length, 1)
            order = np.argsort(term, kind="stable")
            owner, term, times = owner[order], term[order], times[order]
            added = weights[term] * (1_000_000_000 * times // (1_000 * times + 20 * damping[owner]))
            present, starts = np.unique(term, return_index=True)
            ends = np.append(starts[1:], len(term))
            lists = {int(t): (int(added[a:b].max()), owner[a:b], added[a:b]) for t, a, b in zip(present, starts, ends)}
            for i, (_, terms) in enumerate(wanted):
                scores, found = best[i]
                least = int(scores[-1]) if len(scores) == top else 1
                new = rank_block([lists[t] for t in terms if t in lists], len(ids), top, least)
                hit = np.flatnonzero(new >= least)
                scores, found = np.concatenate([scores, new[hit]]), np.concatenate([found, ids[hit]])
                keep = np.lexsort((found, -scores))[:top]
                best[i] = scores[keep], found[keep]
        for (key, _), (scores, found) in zip(wanted, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(scores), pa.int64()), pa.array(found), pa.array(scores)],
                names=["item", "doc_id", "score"])
    return run
