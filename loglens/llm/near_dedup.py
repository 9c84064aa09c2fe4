"""Near duplicates by MinHash: many universal hash minima, banding, verification.

Each document becomes a set of word shingles.  Documents with the same set are
one class from the start, so a group of copies costs one representative.  The
signature holds the minima of 128 universal hash functions in 32 bands of four;
two sets with a Jaccard similarity of 0.8 miss all bands with a probability
below 1e-7.  Each class is compared with the first of every bucket it falls in,
by signature and then on the full sets, which links most groups completely.
In buckets that are then still in several parts, every class outside the largest
part is compared with all others, in blocks of bounded size.  Each block returns
only the links that join parts: no link between parts is lost, and no list of all
pairs arises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import WordHashes, map_texts, rows_with_text, stored, words
from loglens.llm.components import connected_components

BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
#: Bytes of shingle sets on each side of a block, on average, and what each set counts for besides its shingles.
BLOCK_BYTES, SET_BYTES = 4 << 20, 8 << 10
_BLOCK = 512


def _mix(x: np.ndarray) -> np.ndarray:
    """Finalising mixer of 64-bit hashes (multiply and shift)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(tokens: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; a shorter text is one run."""
    if not tokens:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    size = min(size, len(ids))
    count = len(ids) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x100000001B3) + ids[i:i + count]
        total ^= total >> np.uint64(33)
    return np.unique(_mix(total))


def _universal(seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a, b, c = rng.integers(0, 2**32, (3, HASHES), dtype=np.uint64).astype(np.uint32)
    return a | np.uint32(1), b | np.uint32(1), c


def signature(shingles: np.ndarray, functions: tuple[np.ndarray, ...]) -> np.ndarray:
    """Minimum of every universal hash function a*low + b*high + c over the set."""
    a, b, c = functions
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(shingles), _BLOCK):
        block = np.multiply.outer(low[i:i + _BLOCK], a)
        block += np.multiply.outer(high[i:i + _BLOCK], b)
        block += c
        np.minimum(least, block.min(axis=0), out=least)
    return least


def _sketcher(size: int):
    def make():
        hashes, functions = WordHashes(), _universal()

        def sketch(texts: list[bytes]) -> list[pa.Array]:
            counts, keys, signatures = [], [], []
            for text in texts:
                found = shingle_set(words(text), size, hashes)
                counts.append(len(found))
                if len(found):
                    keys.append(np.array([found.sum(), _mix(found).sum()]).tobytes())
                    signatures.append(signature(found, functions).tobytes())
                else:
                    keys.append(None)
                    signatures.append(None)
            return [pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                    pa.array(signatures, pa.binary())]
        return sketch
    return make


def _set_maker(size: int):
    def make():
        hashes = WordHashes()
        return lambda texts: [pa.array([shingle_set(words(t), size, hashes).tobytes() for t in texts],
                                       pa.binary())]
    return make


def _passing(pairs: DataFrame, similar) -> DataFrame:
    """Rows (a, b) of ``pairs`` whose two binary columns ``x`` and ``y`` pass the test."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            ok = pa.array([similar(i.as_buffer(), j.as_buffer()) for i, j in zip(x, y)], pa.bool_())
            yield batch.select(["a", "b"]).filter(ok)
    return pairs.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Join ``column`` of both ends of each pair, as x and y."""
    return (pairs.join(table.select(F.col("node").alias("a"), F.col(column).alias("x")), "a")
            .join(table.select(F.col("node").alias("b"), F.col(column).alias("y")), "b"))


def _links(pairs: DataFrame, pool: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures agree well enough and whose full sets reach the similarity."""
    share = percent / 100
    least = (share - 6 * (share * (1 - share) / HASHES) ** 0.5) * HASHES

    def near(x: memoryview, y: memoryview) -> bool:
        return np.count_nonzero(np.frombuffer(x, np.uint32) == np.frombuffer(y, np.uint32)) >= least

    def linked(x: memoryview, y: memoryview) -> bool:
        p, q = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        if 100 * min(len(p), len(q)) < percent * max(len(p), len(q)):
            return False
        both = np.concatenate([p, q])
        both.sort()
        common = np.count_nonzero(both[1:] == both[:-1])
        return 100 * common >= percent * (len(both) - common)

    hopeful = stored(_passing(_with_both(pairs, pool, "signature"), near), "pairs")
    return stored(_passing(_with_both(hopeful, pool, "shingles"), linked), "links")


def _joining_links(table: pa.Table, percent: int) -> pa.Table:
    """Links between the parts of a block, found on full sets; links within a part are left out."""
    nodes, parts = table["node"].to_numpy(), table["part"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    # Each product counts at most ``width`` shingles, which 32 bits hold exactly; their sum needs more.
    common, width = np.zeros((len(sets), len(sets))), 4_096
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), width), np.float32)
        block[row[low:high], column[low:high] - start] = 1
        common += block @ block.T
    found = np.argwhere(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1))
    root = {int(p): int(p) for p in parts}

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    out = []
    for i, j in found[parts[found[:, 0]] != parts[found[:, 1]]]:
        p, q = top(int(parts[i])), top(int(parts[j]))
        if p != q:
            root[p] = q
            out.append((nodes[i], nodes[j]))
    return pa.table({"a": pa.array([x for x, _ in out], pa.int64()), "b": pa.array([x for _, x in out], pa.int64())})


def _open_buckets(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Members of the buckets that are in several parts, each with the ``cells`` (i, j) of its bucket where it is compared.

    Every member falls into one of the bucket's rows of cells.  Those outside the
    largest part (by bytes) also fall into one column, so that each of them meets
    all others, while the largest part isn't compared with itself.  Of buckets
    with the same members one is enough.
    """
    placed = (members.where("n > 2").join(parts.toDF("node", "part"), "node", "left")
              .withColumn("part", F.coalesce("part", "node")))
    sizes = placed.groupBy("bucket", "n", "same", "part").agg(F.sum("bytes").alias("bytes"))
    split = sizes.groupBy("bucket", "n", "same").agg(
        F.sum("bytes").alias("bytes"), F.max(F.struct("bytes", "part")).alias("largest")).where("bytes > largest.bytes")
    once = split.groupBy("n", "same").agg(F.min(F.struct("bucket", "bytes", "largest")).alias("one")).select("one.*")
    blocks = once.select(
        "bucket", F.col("largest.part").alias("largest"), F.ceil(F.col("bytes") / BLOCK_BYTES).alias("rows"),
        F.ceil((F.col("bytes") - F.col("largest.bytes")) / BLOCK_BYTES).alias("columns"))
    row, column = F.pmod(F.xxhash64("node"), F.col("rows")), F.pmod(F.xxhash64("node", F.lit(1)), F.col("columns"))
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    cell = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    along = F.transform(upto("columns"), lambda j: cell(row, j))
    down = F.transform(F.filter(upto("rows"), lambda i: i != row), lambda i: cell(i, column))
    return placed.join(blocks, "bucket").select(
        "bucket", "node", "part", F.when(F.col("part") == F.col("largest"), along).otherwise(F.concat(along, down)).alias("cells"))


def _bucket_links(members: DataFrame, parts: DataFrame, pool: DataFrame, percent: int) -> DataFrame:
    """Links that join the parts of each bucket."""
    return (_open_buckets(members, parts).join(pool.select("node", "shingles"), "node")
            .select("bucket", "node", "part", "shingles", F.explode("cells").alias("cell"))
            .groupBy("bucket", "cell").applyInArrow(lambda table: _joining_links(table, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets reach ``percent`` Jaccard similarity.

    Returns a row for each input row: ``doc`` (a struct of the input columns),
    ``n_shingles``, ``component_id`` (smallest document id that can be reached)
    and ``kept`` (true for exactly one row of each component, one with that
    id).  A text with fewer than ``size`` words is one shingle; empty and null
    texts have none, link with nothing and stay.  Rows without an id come last
    in a component and their ``component_id`` is null if no row has one.
    """
    sketched = stored(map_texts(rows_with_text(docs, text), _sketcher(size),
                                "n_shingles long, same binary, signature binary", text), "sketches")
    who = F.struct(F.col("doc")[doc_id].isNull().alias("no_id"), F.col("doc")[doc_id].alias("id"), F.col("row"))
    classes = stored(
        sketched.where("n_shingles > 0").select("n_shingles", "same", "signature", "row", who.alias("who"))
        .groupBy("n_shingles", "same", "signature").agg(F.min("row").alias("node"), F.min("who").alias("who")),
        "classes")

    bands = [F.xxhash64(F.lit(i), F.substring("signature", 4 * BAND_ROWS * i + 1, 4 * BAND_ROWS))
             for i in range(BANDS)]
    slots = classes.select("node", (8 * F.col("n_shingles") + SET_BYTES).alias("bytes"),
                           F.explode(F.array(*bands)).alias("bucket"))
    # Buckets with the same members agree in ``n`` and ``same``.
    buckets = slots.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("pivot"),
                                          F.bit_xor(F.xxhash64("node")).alias("same")).where("n > 1")
    members = stored(slots.join(buckets, "bucket"), "buckets")

    linked = classes.join(members.select("node").distinct(), "node", "left_semi")
    with_text = sketched.select(F.col("row").alias("node"), F.col("doc")[text].alias("body"))
    pool = stored(map_texts(linked.select("node", "signature").join(with_text, "node"),
                            _set_maker(size), "shingles binary"), "sets")

    pairs = stored(members.where("node > pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
                   .distinct(), "stars")
    links = _links(pairs, pool, percent)
    parts = connected_components(links)
    parts = connected_components(links.union(stored(_bucket_links(members, parts, pool, percent), "links")))

    placed = classes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = placed.groupBy("component").agg(F.min("who").alias("first"))
    named = placed.join(first, "component").select(
        "n_shingles", "same", F.col("first.id").alias("first_id"), F.col("first.row").alias("first_row"))
    empty = sketched.where("n_shingles = 0").select(
        "doc", "n_shingles", F.col("doc")[doc_id].alias("component_id"), F.lit(True).alias("kept"))
    return sketched.where("n_shingles > 0").join(named, ["n_shingles", "same"]).select(
        "doc", "n_shingles", F.col("first_id").alias("component_id"),
        (F.col("row") == F.col("first_row")).alias("kept")).union(empty)


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                         size: int = 5, percent: int = 80) -> DataFrame:
    """The input with one document of each near-duplicate component."""
    return near_duplicates(docs, text, doc_id, size, percent).where("kept").select("doc.*")
