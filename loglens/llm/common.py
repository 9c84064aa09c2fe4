"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.session import scratch_path

#: Most entries a Python worker keeps in a word cache before it starts anew.
CACHE_ENTRIES = 300_000
#: Bytes of text handled at a time; a longer text is handled alone.
BATCH_BYTES = 4_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then read committed files, so lost executors cost a task and
    values such as row numbers stay the same however often they are read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_text(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Columns ``row`` (unique) and ``doc`` (a struct of the input columns).

    Without ``keep_text`` the text leaves ``doc`` for a column ``body``, which
    ``map_texts`` drops, so that it is not carried along.  ``row`` is only
    stable once the result, or what is made of it, is stored.  Packing the input
    into one struct keeps any column names from clashing.
    """
    names = [c for c in docs.columns if keep_text or c != text]
    columns = [F.monotonically_increasing_id().alias("row"),
               F.struct(*[docs[f"`{c}`"] for c in names]).alias("doc")]
    return docs.select(*columns, *([] if keep_text else [docs[text].alias("body")]))


def map_texts(df: DataFrame, make: Callable[[], Callable[[list[bytes]], list[pa.Array]]],
              fields: str, text: str = "text", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Append columns computed from the texts in Arrow batches; the rest passes untouched.

    The texts are those of ``body`` if there is such a column, else of
    ``doc.<text>``; they arrive as UTF-8, null as empty.  ``make`` runs once in
    each task and returns the function that turns a list of texts into one Arrow
    array for each of ``fields`` (a DDL string).  A list holds about ``batch_bytes``
    of text, or one longer text.
    """
    names = df.columns
    kept = [c for c in names if c != "body"]
    added = StructType.fromDDL(fields)
    schema = StructType(df.select(*kept).schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            source = whole.column(names.index("body")) if "body" in names else whole.column(
                names.index("doc")).field(text)
            start = 0
            while start < len(whole):
                size, stop = 0, start
                while stop < len(whole) and (stop == start or size < batch_bytes):
                    size, stop = size + len(source[stop].as_buffer() or b""), stop + 1
                batch = whole.slice(start, stop - start)
                bodies = [b"" if x is None else x for x in
                          source.slice(start, stop - start).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(names.index(c)) for c in kept] + compute(bodies),
                    names=kept + added.names)
                start = stop

    return df.mapInArrow(run, schema)


def words(text: bytes) -> list[bytes]:
    """Words of a text: A-Z lower-cased, split at the six ASCII blanks."""
    return text.lower().split()


_BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
#: A random number for each byte, by which words are told apart; blanks add nothing.
_BYTE = np.where(_BLANK, 0, np.random.default_rng(1).integers(1, 1 << 63, 256)).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(bits: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, for texts of up to 2 ** ``bits`` bytes."""
    return [np.cumprod(np.full(1 << bits, x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64))]


def word_places(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of some texts, the texts as places among them, and where each text starts.

    Words are those of ``words``.  A line feed, the first of the distinct ones, ends
    every text.  All texts are split at once, which is several times faster
    than one by one.
    """
    joined = b"\n".join([b"", *texts, b""]).lower()
    data = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[data])) + 1
    first, last = edges[::2], edges[1::2]
    keys = np.empty(len(first), np.uint64)
    for i in range(0, len(first), 100_000):  # long texts in parts, to need little memory
        start = first[i]
        at, part = first[i:i + 100_000] - start, data[start:last[i:i + 100_000][-1]]
        # A word's key is a polynomial of its bytes; the inverse power takes out where the word stands.
        power, inverse = _powers(max(len(part).bit_length(), 20))
        keys[i:i + 100_000] = np.add.reduceat(_BYTE[part] * power[:len(part)], at) * inverse[at]
    coded = pa.array(keys).dictionary_encode()
    place, seen = coded.indices.to_numpy(), np.empty(len(coded.dictionary), np.int64)
    seen[place[::-1]] = np.arange(len(place))[::-1]
    found = [b"\n", *[joined[a:b] for a, b in zip(first[seen].tolist(), last[seen].tolist())]]
    stops = np.cumsum([len(t) + 1 for t in texts])
    ends = np.searchsorted(first, stops) + np.arange(len(texts))
    places = np.zeros(len(place) + len(texts), np.int32)
    inner = np.ones(len(places), bool)
    inner[ends] = False
    places[inner] = place + 1
    return found, places, np.append(0, ends[:-1] + 1)


#: A-Z in lower case, and every other ASCII character that is neither letter nor digit as a blank.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def letter_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_LETTERS).split()


class WordHashes(dict):
    """Cache from word to its 64-bit hash; emptied when it grows past its bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value
