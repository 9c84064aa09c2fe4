"""Made-up documents for the tests of the corpus operators."""

SCHEMA = "doc_id long, text string, row string, score double, doc string"
#: Null, empty, blank, tied, repeated and very long texts; ids may be null or repeat.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "the cat  sat"), (5, "thecat sat"), (5, "thecat sat"), (None, "thecatsat"),
       (6, "x" * 40_000), (7, "x" * 39_999 + "y"), (8, "x" * 40_000 + "\n"), (9, "é ▁   \x00 <|endoftext|>  \n a")]


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", 0.5, "d") for i, t in rows], SCHEMA)


def random_words(rng, n, vocabulary=400):
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))
