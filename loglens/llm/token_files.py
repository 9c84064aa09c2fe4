"""Token ids in compressed files with one shared dictionary.

Short documents compress badly one by one, so a zstandard dictionary is trained
on serialised id arrays of a sample and used for all.  Each document is its own
frame; a file row holds a block of frames in id order with their offsets and the
dictionary's hash, so one short document can be read without its neighbours.
Files are Parquet, which Spark commits safely to any store it can write to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zlib
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import CACHE_ENTRIES, map_texts, rows_with_text

#: A block ends at this many compressed bytes or documents.
BLOCK_BYTES, BLOCK_DOCS = 4_000_000, 4_096
BLOCKS = ("shard int, doc_ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, "
          "first_token bigint, dictionary_hash string, frames binary")
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the word behind it, cut before punctuation: byte-level tokenizers never join two of these.
_CHUNK = re.compile(f"[{_SPACE}]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-/:-@{{-~])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: A chunk that can stand between line feeds.
_PLAIN = re.compile(f" ?[^{_SPACE}]+")


def id_encoder(tokenizer_json: str):
    """Function from texts to arrays of token ids, each chunk of text encoded once.

    A special token's string in a text becomes that token, as the library reads it.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or "(?!)")
    kind = id_type(tokenizer.get_vocab_size())
    feed = tokenizer.encode("\n", add_special_tokens=False).ids[0]
    known: dict[str, bytes] = {}

    def encode(texts: list[bytes], end: int | None = None) -> list[bytes]:
        tail = b"" if end is None else np.array([end], kind).tobytes()
        plain_texts = [t.decode("utf-8", "replace") for t in texts]
        # A text with a special token is one chunk: the library knows what may stand around it.
        chunks = [[t] if special.search(t) else _CHUNK.findall(t) for t in plain_texts]
        if len(known) > CACHE_ENTRIES:
            known.clear()
        fresh = set().union(*chunks).difference(known)
        plain = [c for c in fresh if _PLAIN.fullmatch(c) and not special.search(c)]
        for chunk in fresh.difference(plain):
            known[chunk] = np.array(tokenizer.encode(chunk, add_special_tokens=False).ids, kind).tobytes()
        # Line feeds keep the joined chunks apart, and no other token of theirs holds one.
        for start in range(0, len(plain), 10_000):
            part = plain[start:start + 10_000]
            joined = tokenizer.encode_batch_fast(["\n".join([*part, ""])], add_special_tokens=False)[0]
            ids = np.array(joined.ids, kind)
            ends = np.flatnonzero(ids == feed).tolist()
            known.update(zip(part, [ids[a:b].tobytes() for a, b in zip([0, *[e + 1 for e in ends]], ends)]))
        return [b"".join(map(known.__getitem__, c)) + tail for c in chunks]
    return encode


def id_type(vocabulary: int) -> type:
    """Smallest unsigned integer type that holds every id."""
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


def train_dictionary(docs: DataFrame, tokenizer_json: str, text: str = "text", end: int = 0,
                     samples: int = 1_000, sample_bytes: int = 16_384, size: int = 65_536) -> bytes:
    """Zstandard dictionary trained on the id arrays of about ``samples`` documents.

    A dictionary changes only how small the files get, never what they hold, so
    a bounded sample is enough.  Too little text to train on gives no dictionary.
    """
    share = samples / max(docs.count(), 1)
    sample = rows_with_text(docs, text, keep_text=False).where(
        F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < F.lit(int(min(share, 1) * (1 << 20)))).select("body")

    def make():
        encode = id_encoder(tokenizer_json)
        return lambda texts: [pa.array([x[:sample_bytes] for x in encode(texts, end)], pa.binary())]
    rows = [bytes(r[0]) for r in map_texts(sample, make, "ids binary").collect()]
    if sum(map(len, rows)) < 8 * size or len(rows) < 16:
        return b""
    try:
        return zstandard.train_dictionary(size, rows).as_bytes()
    except zstandard.ZstdError:  # repetitive samples leave nothing to learn
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, text: str = "text",
                      doc_id: str = "doc_id", end: int = 0) -> None:
    """Encode every whole text, append ``end``, and write the ids in ascending id order.

    Shards are ranges of document ids; rows without an id come first and repeated
    ids stay together, ordered by their tokens.  ``path`` gets the folders
    ``blocks`` and ``dictionary`` and must not exist.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_json, text, end)
    mark = xxhash.xxh3_64_hexdigest(dictionary)
    spark.createDataFrame([(mark, dictionary)], "dictionary_hash string, dictionary binary").coalesce(
        1).write.parquet(f"{path}/dictionary")

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(docs.approxQuantile(doc_id, [i / shards for i in range(1, shards)], 0.1 / shards))
    ids = F.col("doc")[doc_id].cast("long")
    # The boundaries come from the ids alone, so texts are encoded once and shuffled once.
    bound_list = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>")
    shard = F.coalesce(F.size(F.filter(bound_list, lambda b: b < F.col("doc_id"))), F.lit(0))

    def make():
        encode = id_encoder(tokenizer_json)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)
                                          if dictionary else None)
        width = np.dtype(id_type(vocabulary_size(tokenizer_json))).itemsize

        def pack(texts: list[bytes]) -> list[pa.Array]:
            encoded = encode(texts, end)
            return [pa.array([len(x) // width for x in encoded], pa.int64()),
                    pa.array([packer.compress(x) for x in encoded], pa.binary())]
        return pack

    packed = map_texts(rows_with_text(docs, text, keep_text=False).select(ids.alias("doc_id"), "body"),
                       make, "n_tokens long, frame binary").select(shard.alias("shard"), "*")
    ordered = packed.repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions(
        "shard", F.col("doc_id").asc_nulls_first(), "n_tokens", "frame")
    ordered.mapInArrow(_to_blocks(mark), BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def vocabulary_size(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json).get_vocab_size()


def _to_blocks(mark: str):
    """Join sorted frames into blocks of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, held = None, 0, []

        def block():
            sizes = np.cumsum([0] + [len(f) for _, _, f in held])
            row = {"shard": shard, "doc_ids": [i for i, _, _ in held], "n_tokens": [n for _, n, _ in held],
                   "offsets": sizes.tolist(), "first_token": first, "dictionary_hash": mark,
                   "frames": b"".join(f for _, _, f in held)}
            kinds = [pa.int32(), *[pa.list_(pa.int64())] * 3, pa.int64(), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

        size = 0
        for batch in batches:
            for part, doc_id, count, frame in zip(*(batch.column(c).to_pylist() for c in (
                    "shard", "doc_id", "n_tokens", "frame"))):
                if held and (part != shard or size >= BLOCK_BYTES or len(held) >= BLOCK_DOCS):
                    yield block()
                    first, size, held = (first + sum(n for _, n, _ in held)) * (part == shard), 0, []
                shard = part
                held.append((doc_id, count, frame))
                size += len(frame)
        if held:
            yield block()
    return run


def read_token_files(spark: SparkSession, path: str, vocabulary: int, with_ids: bool = False) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, and ``ids`` on demand.

    ``start`` counts the ids of all documents before it; the checksum covers the
    ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    (mark, dictionary), = spark.read.parquet(f"{path}/dictionary").select("dictionary_hash", "dictionary").collect()
    # One total for each shard, of which there are as many as write tasks.
    totals = sorted(blocks.groupBy("shard").agg(F.sum(F.aggregate(
        "n_tokens", F.lit(0).cast("long"), lambda a, n: a + n))).collect())
    before = dict(zip([s for s, _ in totals], np.cumsum([0] + [n for _, n in totals]).tolist()))
    kind, fields = id_type(vocabulary), "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(dictionary))
                                              if dictionary else None)
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_hash"] != mark:
                    raise ValueError("a block was written with another dictionary")
                frames, offsets, counts = memoryview(block["frames"]), block["offsets"], block["n_tokens"]
                ids = [np.frombuffer(unpacker.decompress(frames[a:b]), kind).astype("<u4")
                       for a, b in zip(offsets, offsets[1:])]
                starts = np.cumsum([before[block["shard"]] + block["first_token"]] + counts)[:-1]
                columns = [pa.array(block["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                           pa.array([len(x) for x in ids], pa.int64()),
                           pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)
    return blocks.mapInArrow(run, fields)


def read_document(spark: SparkSession, path: str, vocabulary: int, doc_id: int) -> list[int] | None:
    """Ids of one document: its block's offset index finds the frame, and only that is unpacked."""
    at = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    row = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").where(at > 0)
           .select(F.expr(f"substring(frames, int(offsets[int(array_position(doc_ids, {int(doc_id)}L)) - 1]) + 1, "
                          f"int(offsets[int(array_position(doc_ids, {int(doc_id)}L))] "
                          f"- offsets[int(array_position(doc_ids, {int(doc_id)}L)) - 1]))")).first())
    if row is None:
        return None
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").select("dictionary").first()[0])
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    return np.frombuffer(unpacker.decompress(bytes(row[0])), id_type(vocabulary)).tolist()
