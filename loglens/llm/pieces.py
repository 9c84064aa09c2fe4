"""SentencePiece encoding with keyed merge-dropout, and lossless decoding.

Encoding works through an agenda of candidate merges, best rank first.  Each
candidate is skipped at the dropout rate, by random numbers that a hash of the
seed and the text starts.  The same text thus always gives the same pieces, a
word is segmented anew at each of its places, and all segmentations decode to the
exact text.
"""

from __future__ import annotations

from threading import Thread

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from loglens.llm.common import map_texts, rows_with_text

MARK = "▁"


class PieceCodec:
    """Encoder and decoder for the BPE pieces of a SentencePiece model file."""

    def __init__(self, model: bytes, dropout: float = 0.1, seed: int = 0):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.seed, self.dropout = seed, dropout
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        names = [p.piece for p in proto.pieces]
        self.texts = [bytes([int(name[3:5], 16)]) if piece.type == kinds.BYTE
                      else name.replace(MARK, " ").encode() if piece.type == kinds.NORMAL else b""
                      for name, piece in zip(names, proto.pieces)]
        self.byte_ids = {self.texts[i][0]: i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.table, self.sizes = pa.array(self.texts, pa.binary()), np.array([len(t) for t in self.texts])
        self.encoder = SentencePieceProcessor(model_proto=model)

    def _pieces(self, plain: str, key: int) -> np.ndarray:
        """Ids with merges skipped by random numbers that start from ``key``."""
        from sentencepiece import set_random_generator_seed

        if not self.dropout:
            return self.encoder.encode(plain, return_type="numpy")
        out = []

        def run():
            out.append(self.encoder.encode(plain, return_type="numpy", enable_sampling=True, alpha=self.dropout,
                                           nbest_size=-1))

        # The library seeds its generator once in each thread, so every text has a thread of its own.
        set_random_generator_seed(key)
        thread = Thread(target=run)
        thread.start()
        thread.join()
        return out[0]

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a text, with a blank put in front as the model expects."""
        if not text:
            return np.empty(0, np.int32)
        key = xxhash.xxh32_intdigest(text, self.seed) >> 1
        plain = text.decode("utf-8", "replace")
        if MARK not in plain:
            return self._pieces(plain, key)
        # A literal word mark would read as a blank: it is sent as an unused character, then put back as bytes.
        other = next(c for c in map(chr, range(0x10FFFD, 0x100000, -1)) if c not in plain)
        old, new = ([self.byte_ids[b] for b in c.encode()] for c in (other, MARK))
        ids = self._pieces(plain.replace(MARK, other), key).copy()
        at = np.flatnonzero(np.logical_and.reduce(
            [ids[i:len(ids) - len(old) + i + 1] == byte for i, byte in enumerate(old)]))
        for i, byte in enumerate(new):
            ids[at + i] = byte
        return np.delete(ids, np.concatenate([at + i for i in range(len(new), len(old))]))

    def decode(self, ids: pa.Int32Array, ends: np.ndarray) -> list[bytes]:
        """The exact texts of documents whose ids follow each other and end at ``ends``."""
        cuts = np.append(0, self.sizes[ids.to_numpy()].cumsum())[np.append(0, ends)].tolist()
        joined = memoryview(self.table.take(ids).buffers()[2] or b"")
        return [bytes(joined[a + 1:b]) for a, b in zip(cuts, cuts[1:])]


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", dropout: float = 0.1,
                  seed: int = 0) -> DataFrame:
    """Columns ``doc`` (a struct of the other input columns), ``n_pieces`` and ``pieces`` (ids).

    Null and empty texts have no pieces; repeated texts have equal ones.  A
    literal word mark in a text is written as bytes, so it is not taken for a
    blank.
    """
    def make():
        codec = PieceCodec(model, dropout, seed)

        def encode(texts: list[bytes]) -> list[pa.Array]:
            ids = [codec.encode(t) for t in texts]
            counts = np.array([len(x) for x in ids], np.int64)
            values = pa.array(np.concatenate(ids))
            return [pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(np.append(0, counts.cumsum()).astype(np.int32)), values)]
        return encode
    return map_texts(rows_with_text(docs, text, keep_text=False).drop("row"), make,
                     "n_pieces long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model: bytes, pieces: str = "pieces") -> DataFrame:
    """Append ``text``, decoded from the ids in ``pieces``; null ids give an empty text."""
    schema = StructType([*encoded.schema.fields, StructField("text", StringType())])
    at = encoded.columns.index(pieces)

    def run(batches):
        codec = PieceCodec(model)
        for batch in batches:
            lists = batch.column(at)
            texts = codec.decode(lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy().cumsum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                             names=schema.names)
    return encoded.mapInArrow(run, schema)
