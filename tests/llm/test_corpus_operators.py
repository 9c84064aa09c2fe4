"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_rows import ODD, random_words, table
from loglens.llm import (class_lm, components, exact_dedup, licenses, mixing, near_dedup, neighbours, pieces,
                         token_counts, token_files, toxicity)
from loglens.llm.common import word_places, words
from loglens.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path


def test_exact_copies_match_brute_force(spark):
    got = exact_dedup.exact_copies(table(spark, ODD)).select("doc.*", "keep_id", "group_size", "kept").collect()
    assert len(got) == len(ODD)
    groups = {}
    for i, t in ODD:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i or 0, i))
    for r in got:
        group = groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")]
        assert (r.keep_id, r.group_size) == (min(group)[3], len(group))
    assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.drop_copies(table(spark, ODD)).columns == table(spark, []).columns
    assert exact_dedup.exact_copies(table(spark, [])).count() == 0


def near_reference(rows, size, percent):
    sets = []
    for _, t in rows:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * common >= percent * len(sets[i] | sets[j]):
                root[top(i)] = top(j)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(top(i), []).append(rows[i][0])
    return {rows[i][0]: min(groups[top(i)]) for i in range(len(rows))}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, t) for i, (_, t) in enumerate(ODD)]
    for family in range(12):
        base = random_words(rng, 90, 4_000).split()
        for _ in range(10):
            text = list(base)
            for _ in range(rng.randrange(4)):  # similarities fall on both sides of the limit
                text[rng.randrange(90)] = f"n{rng.random()}"
            rows.append((len(rows), " ".join(text)))
    got = near_dedup.near_duplicates(table(spark, rows), size=4)
    assert {r.doc_id: r.component_id for r in got.select("doc.doc_id", "component_id").collect()} == near_reference(
        rows, 4, 80)
    kept = near_dedup.drop_near_duplicates(table(spark, rows), size=4)
    assert kept.columns == table(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(near_reference(rows, 4, 80).values()) | {0, 1, 2})
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_blocks_link_members_that_their_pivot_misses(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 4 * near_dedup.SET_BYTES)
    # A chain: each text shares enough with the next one only.
    words = [f"c{i}" for i in range(200)]
    rows = [(i, " ".join(words[4 * i:4 * i + 100])) for i in range(20)]
    got = near_dedup.near_duplicates(table(spark, rows), size=1)
    assert {r.component_id for r in got.collect()} == {0}


def test_a_bucket_compares_no_more_than_its_smaller_parts_need(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 10)
    # Bucket 1: nodes 0 to 89 are one part, 90 to 99 are apart; bucket 2 has the same members, 3 is in one part.
    rows = [(node, 1, bucket, 100, 7) for bucket in (1, 2) for node in range(100)] + [(n, 1, 3, 90, 8) for n in range(90)]
    members = spark.createDataFrame(rows, "node long, bytes long, bucket long, n long, same long")
    parts = spark.createDataFrame([(n, 0) for n in range(90)], "node long, component long")
    got = near_dedup._open_buckets(members, parts).collect()
    assert {r.bucket for r in got} == {1} and len(got) == 100
    cells = {r.node: {(c.i, c.j) for c in r.cells} for r in got}
    assert all(cells[a] & cells[b] for a in range(90, 100) for b in range(100))
    assert {len(cells[n]) for n in range(90)} == {1} and {len(cells[n]) for n in range(90, 100)} == {10}


def test_long_chains_are_linked_without_comparing_all_their_texts(spark):
    words = [f"c{i}" for i in range(1_300)]
    rows = [(i, " ".join(words[4 * i:4 * i + 100])) for i in range(300)]
    assert {r.component_id for r in near_dedup.near_duplicates(table(spark, rows), size=1).collect()} == {0}


def test_components_of_chains_stars_and_repeated_edges(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (101, 100), (500, 500)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100)}
    assert len(got) == 71


def test_neighbours_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1_500, 24))
    vectors[700:760] = vectors[0]  # ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2_000, None), (2_001, [0.0] * 24), (2_002, [float("nan")] * 24), (2_003, [None] * 24), (2_004, [1.0]), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1_500, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        best = np.argsort(-scores, kind="stable")[:5]
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in found] == [1, 2, 3, 4, 5]
        hits += len({v for _, v, _ in found} & set(best.tolist()))
        assert all(abs(s - unit[v] @ unit[q]) < 1e-12 for _, v, s in found)
    assert hits >= 0.9 * 5 * 30
    assert [r.vec_id for r in sorted(got) if r.query_id == 0] == [700, 701, 702, 703, 704]
    # Vectors of another length are compared with each other, and repeated rows count once.
    pair = [(3_000, [1.0, 0.0]), (3_001, [1.0, 1.0]), (3_001, [1.0, 1.0]), (3_002, [0.0, 2.0])]
    short = neighbours.nearest_neighbours(df.union(spark.createDataFrame(pair, df.schema)), F.col("id") == 3_000).collect()
    assert [(r.vec_id, round(r.score, 12)) for r in sorted(short, key=lambda r: r.rank)] == [(3_001, round(0.5 ** 0.5, 12)), (3_002, 0.0)]
    few = neighbours.nearest_neighbours(df.where("vec_id < 4"), F.col("id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert neighbours.nearest_neighbours(df.where("false"), F.col("id") == 0).count() == 0


def test_token_files_hold_the_librarys_ids(spark, tmp_dir):
    from tokenizers import Tokenizer

    with open(tokenizer_path(BYTE_TOKENIZER), encoding="utf-8") as file:
        source = file.read()
    tokenizer = Tokenizer.from_str(source)
    rng = random.Random(1)
    extra = ["".join(rng.choice(["a", "B", "é", " ", "  ", "\n", "\t", "'s", "1", "!", "\xa0", " ", "中", "\x1c"])
                     for _ in range(60)) for _ in range(60)] + ["a <|endoftext|>b", "<|endoftext|>" * 2, "x<|endoftext|>  "]
    rows = [(100 - i, t) for i, t in enumerate([t for _, t in ODD] + extra)]
    token_files.write_token_files(table(spark, rows), tmp_dir + "/ids", source)
    size = tokenizer.get_vocab_size()
    got = {r.doc_id: r for r in token_files.read_token_files(spark, tmp_dir + "/ids", size, with_ids=True).collect()}
    start = 0
    for doc_id, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        r = got[doc_id]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_document(spark, tmp_dir + "/ids", size, 97) == got[97].ids
    assert token_files.read_document(spark, tmp_dir + "/ids", size, 1_000) is None
    token_files.write_token_files(table(spark, []), tmp_dir + "/none", source)
    assert token_files.read_token_files(spark, tmp_dir + "/none", size).count() == 0


def test_token_counts_match_the_unigram_library(spark):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    scores = token_counts.piece_scores(tokenizer_path(PIECE_MODEL))
    with open(tokenizer_path(PIECE_MODEL), "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        piece.score = scores.get(piece.piece, 0.0)
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = [random_words(random.Random(i), 30) + " international, straightforward (reasons) été" for i in range(20)]
    got = token_counts.count_tokens(table(spark, list(enumerate(texts))), scores).select("doc.doc_id", "n_tokens").collect()
    assert {r.doc_id: r.n_tokens for r in got} == {
        i: sum(len(library.encode(w)) for w in t.split()) for i, t in enumerate(texts)}
    odd = token_counts.count_tokens(table(spark, ODD), scores).collect()
    assert [(r.n_words, r.n_tokens) for r in odd][:3] == [(0, 0)] * 3


def test_class_model_counts_and_held_out_gain(spark):
    rng = random.Random(9)
    # Words of two kinds take turns, which only a model of classes over time can use.
    texts = [" ".join(f"{'ab'[i % 2]}{int(200 * rng.random() ** 3)}" for i in range(80)) for _ in range(150)]
    train = list(enumerate(texts[:120])) + [(900, None)]
    test = dict(enumerate(texts[120:] + [t for _, t in ODD]))
    model = class_lm.train_class_model(table(spark, train), classes=8)
    counts = Counter(w for _, t in train for w in (t or "").encode().lower().split() + [b"\n"])
    total, kinds = sum(counts.values()), len(counts)
    got = class_lm.score_texts(table(spark, test.items()), model).select(
        "doc.doc_id", "n_tokens", "n_known", "base_score", "score").collect()
    assert len(got) == len(test)
    for r in got:
        tokens = (test[r.doc_id] or "").encode().lower().split() + [b"\n"]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert abs(r.base_score - sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens)) < 1e-6
    fair = [r for r in got if r.doc_id < 30]
    assert sum(r.score for r in fair) > sum(r.base_score for r in fair) + 10 * len(fair)
    empty = class_lm.train_class_model(table(spark, []))
    assert all(np.isfinite(r.score) for r in class_lm.score_texts(table(spark, ODD), empty).collect())


def test_class_model_is_a_probability(spark):
    model = class_lm.train_class_model(table(spark, [(i, random_words(random.Random(i), 50)) for i in range(20)]), classes=4)
    assert np.allclose((10 ** model.transitions).sum(1), 1)
    rows = model.counts.collect()
    seen = np.bincount([r.kind for r in rows], [r.n - model.discount for r in rows], 4)
    assert np.allclose((seen + model.unseen) / (model.class_total + 1), 1)


def test_words_seen_once_are_joined_at_any_size(spark):
    for size in (1, 50):
        texts = [f"often new{i} often" for i in range(size)]
        model = class_lm.train_class_model(table(spark, enumerate(texts)), classes=4)
        ids = class_lm.TokenIds()
        assert sorted(model.frequent) == sorted([ids[b"often"], ids[class_lm.END]])
        assert model.counts.count() == size + 2
        got = class_lm.score_texts(table(spark, enumerate(texts)), model).collect()
        assert [(r.n_tokens, r.n_known) for r in got] == [(4, 4)] * size


def test_texts_split_together_have_the_words_of_each():
    texts = [(t or "").encode() for _, t in ODD] + [b"", b" ", b"\x0b A\tb  a\x1c\xc2\xa0 \n"]
    for part in (texts, [b""], [b"", b" "], [b"x"]):
        found, places, starts = word_places(part)
        assert len(set(found)) == len(found)
        for text, start, stop in zip(part, starts, [*starts[1:], len(places)], strict=True):
            assert [found[i] for i in places[start:stop]] == [*words(text), b"\n"]


@pytest.mark.parametrize("frequent", [20, 1 << 18])
def test_rare_words_get_classes_from_their_neighbours(spark, monkeypatch, frequent):
    monkeypatch.setattr(class_lm, "CLUSTERED", 20)
    monkeypatch.setattr(class_lm, "FREQUENT", frequent)
    rng = random.Random(3)
    # Words of two kinds take turns; the ending says nothing about the kind.
    texts = [" ".join(f"{'ab'[i % 2]}{int(400 * rng.random() ** 2)}xyz" for i in range(80)) for _ in range(200)]
    model = class_lm.train_class_model(table(spark, enumerate(texts)), classes=4)
    kinds = {r.token: r.kind for r in model.counts.collect()}
    counts, ids = Counter(w for t in texts for w in t.encode().split()), class_lm.TokenIds()
    assert len(kinds) == len(counts) + 1
    by_class = {}
    for word in counts:
        by_class.setdefault(kinds[ids[word]], Counter())[word[:1]] += 1
    assert sum(max(c.values()) for c in by_class.values()) > 0.9 * len(counts)

    # Scores equal those of a walk through each text with all words at hand.
    rows = {r.token: r for r in model.counts.collect()}
    new = [*texts[:5], "never a1xyz seen before", None]
    for r in class_lm.score_texts(table(spark, enumerate(new)), model).select("doc.doc_id", "score").collect():
        last, score = rows[ids[class_lm.END]].kind, 0
        for word in (new[r.doc_id] or "").encode().split() + [class_lm.END]:
            row = rows.get(ids[word])
            kind = row.kind if row else model.unseen_kinds[ids[word] % class_lm.GROUPS]
            mass = row.n - model.discount if row else model.unseen[kind]
            score += model.transitions[last, kind] + np.log10(mass / (model.class_total[kind] + 1))
            last = kind
        assert abs(score - r.score) < 1e-6


def test_mixing_reaches_its_targets(spark):
    rng = random.Random(2)
    words = {"x": "uno dos tres cuatro", "y": "one two three four", "z": "eins zwei drei vier"}
    rows = [(lang, " ".join(rng.choice(words[lang].split()) for _ in range(rng.randrange(5, 60))))
            for lang in "x" * 200 + "y" * 60 + "z" * 40]
    docs = spark.createDataFrame([(i, t, lang, 0.0) for i, (lang, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, rate double")
    targets = {"x": 0.2, "y": 0.5, "z": 0.3}
    for least in (0.0, 1.0):
        mixed = mixing.mix_to_targets(docs, docs, targets, least=least).cache()
        assert mixed.agg(F.min("rate")).first()[0] >= least
        sums = mixed.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[i]) for i in range(3)]).first()
        assert np.allclose(np.array(sums) / sum(sums), list(targets.values()), atol=0.01)
    again = mixing.mixed_documents(docs, docs, targets)
    assert again.columns == docs.columns and again.select("doc_id").distinct().count() == len(rows)
    odd = table(spark, ODD).withColumn("lang", F.lit(None).cast("string"))
    assert mixing.mix_to_targets(odd, odd, targets).count() == len(ODD)
    assert mixing.mix_to_targets(docs.where("false"), docs, targets).count() == 0


def test_mixing_counts_words_and_finds_the_least_squares_rates(spark):
    rows = [("x", "uno  dos\n\n tres"), ("x", "   "), ("x", ""), ("x", None), ("x", " uno"), ("y", "one\ttwo "),
            ("y", "one two three four"), ("y", "\x0b")]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string")
    got = mixing.mix_to_targets(docs, docs, {"x": 0.3, "y": 0.7}).orderBy("doc.doc_id").collect()
    assert [r.tokens for r in got] == [len((t or "").split()) for _, t in rows]
    tokens, share = np.array([r.tokens for r in got], float), np.array([r.posterior for r in got])
    amounts, rates = share * tokens[:, None], np.ones(len(got))
    goal = np.array([0.3, 0.7]) * tokens.sum()
    for _ in range(20_000):  # plain projected gradient with a small step
        rates = np.maximum(0, rates - 0.002 * amounts @ (rates @ amounts - goal))
    assert np.allclose(np.array([r.rate for r in got]) @ amounts, rates @ amounts, atol=0.01 * tokens.sum())


def test_classifier_sample_is_bounded_for_each_domain(spark):
    docs = spark.createDataFrame([(f"{w} {i}", lang) for lang, w, n in (("x", "uno", 3_000), ("y", "one", 5)) for i in range(n)],
                                 "text string, lang string")
    rows = mixing.domain_posteriors(docs, docs, ["x", "y", "z"], max_labelled=100).collect()
    right = [r.posterior.index(max(r.posterior)) == ["x", "y"].index(r.doc.lang) for r in rows]
    assert len(rows) == 3_005 and sum(right) > 2_990 and all(r.posterior[2] == 0 for r in rows)


def test_pieces_round_trip_and_vary(spark):
    from sentencepiece import SentencePieceProcessor

    with open(tokenizer_path(PIECE_MODEL), "rb") as file:
        model = file.read()
    rows = [(i, t) for i, (_, t) in enumerate(ODD)] + [(50 + i, "Several international reasons " + "!" * i) for i in range(20)]
    got = pieces.decode_pieces(pieces.encode_pieces(table(spark, rows), model, dropout=0.3), model).select(
        "doc.doc_id", "n_pieces", "pieces", "text").collect()
    assert {r.doc_id: r.text for r in got} == {i: t or "" for i, t in rows}
    assert len({tuple(r.pieces[:5]) for r in got if r.doc_id >= 50}) > 1
    library = SentencePieceProcessor(model_proto=model)
    plain = pieces.encode_pieces(table(spark, rows[-20:]), model, dropout=0).select("doc.doc_id", "pieces").collect()
    assert {r.doc_id: r.pieces for r in plain} == {i: library.encode(t) for i, t in rows[-20:]}


def test_merges_are_skipped_anew_at_each_place():
    with open(tokenizer_path(PIECE_MODEL), "rb") as file:
        codec = pieces.PieceCodec(file.read(), dropout=0.3)
    text = b"international " * 200
    ids = codec.encode(text).tolist()
    assert ids == codec.encode(text).tolist() and codec.decode(pa.array(ids, pa.int32()), np.array([len(ids)])) == [text]
    starts = [i for i, x in enumerate(ids) if codec.texts[x].startswith(b" ")] + [len(ids)]
    assert len({tuple(ids[a:b]) for a, b in zip(starts, starts[1:])}) > 4


def test_a_text_of_word_marks_is_encoded_quickly():
    with open(tokenizer_path(PIECE_MODEL), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    text = "▁ a▁▁b".encode() * 150_000
    began = time.process_time()
    ids = codec.encode(text)
    assert codec.decode(pa.array(ids), np.array([len(ids)])) == [text]
    assert time.process_time() - began < 30


def test_toxicity_is_learned_from_positive_and_unlabelled_text(spark):
    rng = random.Random(4)
    rows, marks = [], []
    for i in range(900):
        toxic = i % 6 == 0
        text = random_words(rng, 40).split()
        if toxic:  # made-up words stand for insults
            for _ in range(3):
                text[rng.randrange(40)] = rng.choice(["blorfed", "Blorfing", "zwackel", "zwackels!"])
        rows.append((i, " ".join(text)))
        if i < 600 and i % 5 < 3:
            marks.append((i, int(toxic)))
    labels = spark.createDataFrame(marks + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(table(spark, rows[:600]), labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, rows[600:]), model).select(
        "doc.doc_id", "score").collect()}
    called = {i for i, s in scores.items() if s >= 0.7}
    toxic = {i for i in scores if i % 6 == 0}
    assert len(called & toxic) >= 0.9 * len(toxic) and len(called - toxic) <= 0.02 * len(scores)
    odd = toxicity.score_toxicity(table(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.train_toxicity(table(spark, rows), labels.where("toxic = 0")) is None
    assert toxicity.drop_toxic(table(spark, ODD), None).count() == len(ODD)


@pytest.mark.parametrize("text,words,base,places,labels", [
    ("Released under the MIT License.", 5, 1, (1, 1), "mit"),
    ("Under the MIT license! under-the-mit-license", 8, 2, (0, 4), "mit"),
    ("Licensed under the Apache License, Version 2.0.", 8, 1, (3, 3), "apache-2"),
    ("Licensed under CC BY-NC 4.0.", 7, 1, (2, 2), "cc-by-nc"),
    ("SPDX-License-Identifier: LGPL-3.0", 6, 0, (None, None), "lgpl-3"),
    ("This work is licensed under the GNU General Public License, version 3.", 12, 0, (None, None), "gpl-3"),
    ("understand the mit license; a permit licensed nobody", 8, 0, (None, None), "mit"),
    ("Our code is released under GPL v3.", 7, 0, (None, None), "gpl-3"),
    ("The tool is available under MIT.", 6, 0, (None, None), "mit"),
    ("The committee met under the tree.", 6, 0, (None, None), ""),
    ("Es gilt die License mit Auflagen.", 6, 0, (None, None), ""),
    ("Under a permissive license cc by the team.", 8, 0, (None, None), ""),
    ("Une licence mit fin au conflit.", 6, 0, (None, None), ""),
    ("License type: MIT", 3, 0, (None, None), "mit"),
    ("License: GPL v3", 3, 0, (None, None), "gpl-3"),
    (None, 0, 0, (None, None), ""),
])
def test_license_statements(spark, text, words, base, places, labels):
    r = licenses.scan_licenses(table(spark, [(1, text)])).first()
    assert (r.n_words, r.n_base, (r.first_word, r.last_word), r.labels) == (words, base, places, labels)
    assert (r.score > 0) == bool(labels)


@pytest.mark.parametrize("text,label", [
    *[(f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General "
       f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at your "
       f"option) any later version. You should have received a copy of the GNU {name}General Public License along with "
       "this program.", label) for name, version, label in [
           ("", "2", "gpl-2"), ("", "3", "gpl-3"), ("Lesser ", "2.1", "lgpl-2.1"), ("Lesser ", "3", "lgpl-3"),
           ("Affero ", "3", "agpl-3")]],
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
    ("Distributed under the GNU General Public License.", "gpl"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions:", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: 1. Redistributions of source code must retain the above copyright notice. 3. Neither the "
     "name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
     "this software without specific prior written permission.", "bsd-3-clause"),
])
def test_standard_license_notices(text, label):
    flat = b" ".join(text.encode().translate(licenses._WORD_BYTES).split()).decode()
    assert {k[2] for k in licenses.find_licenses(flat, licenses._rules())} == {label}


def test_base_license_phrases_match_brute_force(spark):
    rng, phrases = random.Random(8), licenses.PHRASES
    parts = [*phrases, *" ".join(phrases).split(), "x", "mitx", "under the"]
    rows = [(i, rng.choice([" ", "-", ". "]).join(rng.choice(parts) for _ in range(rng.randrange(30)))) for i in range(200)]
    got = {r.doc_id: r for r in licenses.scan_licenses(table(spark, rows)).select("doc.doc_id", "*").collect()}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        at = [(k, label) for k in range(len(words)) for phrase, label in phrases.items()
              if words[k:k + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(at))
        assert (r.first_word, r.last_word) == (min(at)[0] if at else None, max(at)[0] if at else None)
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert {label for _, label in at} <= set(r.labels.split(","))


def test_many_license_statements_take_little_time():
    text, rules = "this is under the mit license and licensed under gpl v3 " * 4_000, licenses._rules()
    began = time.process_time()
    assert len(licenses.find_licenses(text.strip(), rules)) == 8_000
    assert time.process_time() - began < 15


@pytest.mark.parametrize("statement", [
    "spdx license identifier {}", "dual licensed under {}", "relicenced by the {}", "{} licence", "license type {}",
    *(f"{verb} under {{}}" for verb in ("released", "distributed", "published", "available", "provided", "redistributed", "shared")),
    *(f"{verb} the {{}}" for verb in ("subject to", "governed by", "permitted by", "covered by", "in accordance with"))])
def test_each_form_is_found_without_other_words(statement):
    for text in (statement, f"code {statement} here"):
        found = licenses.find_licenses(text.format("gpl v3"), licenses._rules())
        assert [label for _, _, label, _ in found] == ["gpl-3"]
        assert "gpl v3" in text.format("gpl v3")[found[0][0]:found[0][1]]


def test_no_pattern_runs_on_texts_without_a_statement():
    class Pattern:
        def finditer(self, text):
            raise AssertionError(text)

    rules = [(words, [(*rule[:-1], Pattern()) for rule in patterns]) for words, patterns in licenses._rules()]
    assert licenses.find_licenses("we permit no limit to the server under a creative font", rules) == []
    assert licenses.find_licenses("", rules) == []


def test_hundreds_of_license_rules():
    assert sum(len(rules) for _, rules in licenses._rules()) > 300


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder).select("doc_id").distinct().count()
    assert 0.7 * docs.count() < got < docs.count()
    assert len(corpus_pipeline.STAGES) == 5
