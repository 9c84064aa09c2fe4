"""SimHash groups, target resampling and ranked search against plain Python versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_rows import ODD, random_words, table
from loglens.llm import lexical_search, resampling, simhash

TOO_LONG = [(30, "word " * 30_000), (31, "a b " * 40_000 + "c")]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def varied_texts(rng, count):
    """Texts of which many are copies of others with a word or two changed."""
    texts = [random_words(rng, rng.randrange(1, 60)) for _ in range(count)]
    for i in range(count // 2, count):
        text = texts[rng.randrange(count // 2)].split()
        if rng.random() < 0.7:
            text[rng.randrange(len(text))] = rng.choice(["new", "other"])
        texts[i] = " ".join(text)
    return texts


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(3)
    rows = ODD + TOO_LONG + [(100 + i, t) for i, t in enumerate(varied_texts(rng, 250))]
    marks = [plain_fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x
    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 2:
                root[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[top(i)] = min(key, least.get(top(i), key))
    expected = Counter((key, marks[i], least.get(top(i))) for i, (key, _) in enumerate(rows))
    got = simhash.simhash_groups(table(spark, rows)).select("doc.doc_id", "fingerprint", "component_id").collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == expected
    assert simhash.simhash_groups(table(spark, [])).count() == 0


@pytest.mark.parametrize("distance", [2, 4])
def test_close_pairs_connect_every_near_value(spark, distance):
    rng = random.Random(distance)
    base = [rng.getrandbits(64) for _ in range(6)]
    values = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(5))) for b in base for _ in range(12)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "v long"), distance).collect()
    group = {v: v for v in signed}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x
    for r in links:
        assert 0 < ((r.a ^ r.b) % 2**64).bit_count() <= distance
        group[top(r.a)] = top(r.b)
    assert all(top(a) == top(b) for a in signed for b in signed if ((a ^ b) % 2**64).bit_count() <= distance)
    with pytest.raises(ValueError):
        simhash.close_pairs(spark.range(1), 3)


def letter_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_draw(docs, target):
    def grams(text):
        words = letter_terms(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2) for i in range(len(words) - n + 1)]
    s, t = (Counter(b for _, text in rows for b in grams(text)) for rows in (docs, target))
    s_all, t_all = sum(s.values()), sum(t.values())
    out = []
    for key, text in docs:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in grams(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r, (_, text) in zip(out, docs) if len(letter_terms(text)) >= 20),
                  key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for i, r in enumerate(able[:25 * len(able) // 100]):
        r[4] = i + 1
    return Counter(map(tuple, out))


def test_resampling_matches_plain_version(spark):
    rng = random.Random(4)
    docs = ODD + TOO_LONG + [(100 + i, t) for i, t in enumerate(varied_texts(rng, 200))] + [
        (900, "Straße—ÄB, x_y  3.5% " * 9), (901, "one"), (902, "--- ???")]
    target = [(1, random_words(rng, 300, 60)), (2, None), (2, "Straße ÄB")]
    got = resampling.resample_to_target(table(spark, docs), table(spark, target)).select(
        "doc.doc_id", "n_features", "weight", "score", "rank").collect()
    assert Counter(map(tuple, got)) == plain_draw(docs, target)
    assert resampling.resample_to_target(table(spark, []), table(spark, target)).count() == 0
    none = resampling.resample_to_target(table(spark, docs), table(spark, []), percent=100, least_words=0)
    assert none.where("rank is null").count() == 0


def test_longer_grams_and_more_buckets():
    pattern = resampling.gram_pattern(3)
    count, found = resampling.gram_buckets(b"One two,three four", pattern, 1 << 20)
    words = ["one", "two", "three", "four"]
    runs = [" ".join(words[i:i + n]) for i in range(4) for n in (1, 2, 3) if i + n <= 4]
    assert count == 4 and found.tolist() == [zlib.crc32(r.encode()) % (1 << 20) for r in runs]


def plain_search(docs, queries, top):
    terms = [Counter(letter_terms(text)) for _, text in docs]
    total, length = sum(1 for t in terms if t), sum(sum(t.values()) for t in terms)
    wanted = {}
    for key, text in queries:
        wanted.setdefault(key, set()).update(letter_terms(text))
    out = []
    for key, words in wanted.items():
        scores = []
        for (doc, _), held in zip(docs, terms):
            m, score = 50 + 50 * sum(held.values()) * total // length, 0
            for w in words & set(held):
                df = sum(1 for t in terms if w in t)
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * (
                    10**9 * held[w] // (1000 * held[w] + 20 * m))
            if score:
                scores.append((-score, doc is None, doc))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(key, i + 1, doc, -score) for i, (score, _, doc) in enumerate(scores[:top])]
    return Counter(out)


@pytest.mark.parametrize("block,query_bytes", [(1 << 16, 8_000_000), (7, 300)])
def test_search_matches_brute_force(spark, monkeypatch, block, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(5)
    docs = ODD + TOO_LONG + [(100 + i, t) for i, t in enumerate(varied_texts(rng, 300))]
    queries = [(i, random_words(rng, rng.randrange(1, 25))) for i in range(12)] + [
        (3, "w1 W2 w2"), (20, None), (21, ""), (22, "nowhere"), (None, "the cat")]
    ranked = lexical_search._ranker

    def small_blocks(*args):
        run = ranked(*args)

        def limited(batches):
            lexical_search.BLOCK_DOCS = block  # set in the Python worker
            yield from run(batches)
        return limited
    monkeypatch.setattr(lexical_search, "_ranker", small_blocks)
    got = lexical_search.search(table(spark, docs), table(spark, queries), query_id="doc_id", top=10)
    assert got.columns == ["doc_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == plain_search(docs, queries, 10)


def test_search_without_documents_or_queries(spark):
    some = table(spark, [(1, "a b")])
    assert lexical_search.search(table(spark, []), some, query_id="doc_id").count() == 0
    assert lexical_search.search(some, table(spark, []), query_id="doc_id").count() == 0
    assert lexical_search.search(some.withColumn("item", F.lit(1)), some.withColumnRenamed("doc_id", "item_id")).first().rank == 1
