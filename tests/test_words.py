"""Tokens, stop words, long words and top-k on hand-written lines."""

from __future__ import annotations

import collections

import pytest

from loglens.operators import words as wd


def tokens_of(spark, text):
    df = spark.createDataFrame([("b", 1, text)], "file_name string, line_no bigint, value string")
    return [r.word for r in wd.tokenize(df).orderBy("position").collect()]


@pytest.mark.parametrize("text,expected", [
    ("The MARKET market,", ["the", "market", "market,"]),
    ("because ab-cd-ef the.", ["because", "ab-cd-ef", "the."]),
    ("  double  spaces\tand tab ", ["double", "spaces\tand", "tab"]),
    ("a\r\nb", ["a", "b"]),
    ("\t", []),
    ("", []),
    (None, []),
    ("İstavo ΟΔΟΣ", ["i̇stavo", "οδος"]),
    ("(word don't", ["(word", "don't"]),
])
def test_tokenize(spark, text, expected):
    assert tokens_of(spark, text) == expected


def test_stop_words_and_long_words(spark):
    lines = spark.createDataFrame(
        [("b", 1, "The MARKET market, because ab-cd-ef the. 12345 123456 ølvik123456 said said")],
        "file_name string, line_no bigint, value string")
    counts = wd.word_counts(wd.tokenize(lines))
    stop = spark.createDataFrame([("THE",), ("because ",), ("the",), ("",), ("Said",)], "value string")
    content = {r.word: r["count"] for r in wd.remove_stop_words(counts, stop).collect()}
    assert content == {"market": 1, "market,": 1, "because": 1, "ab-cd-ef": 1, "the.": 1,
                       "12345": 1, "123456": 1, "ølvik123456": 1}
    listed = {r.word for r in wd.remove_stop_words(counts, ["The", "said"]).collect()}
    assert "the" not in listed and "said" not in listed and "because" in listed
    long_words = {r.word for r in wd.keep_long_words(counts).collect()}
    assert long_words == {"market", "market,", "because", "123456"}


def test_top_words_ranks_and_ties(spark):
    text = "b a c a b d e e"
    lines = spark.createDataFrame([("f", 1, text), ("f", 2, "a")], "file_name string, line_no bigint, value string")
    top = [(r["rank"], r.word, r["count"]) for r in wd.top_words(lines, [], k=3).collect()]
    assert top == [(1, "a", 3), (2, "b", 2), (3, "e", 2)]


def test_counts_add_up_and_match_python(spark):
    # Made-up corpus lines for the test.
    texts = ["one two two", "Three three THREE", " ", "two\tfour four,", "ΣΟΦΙΑΣ σοφια"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)],
                                  "file_name string, line_no bigint, value string")
    got = {r.word: r["count"] for r in wd.word_counts(wd.tokenize(lines)).collect()}
    expected = collections.Counter(
        w for t in texts for w in t.lower().replace("\r", " ").replace("\n", " ").split(" ")
        if w.strip() != "")
    assert got == dict(expected)
