"""From raw documents to training tokens, in five stages.

Toxic documents go, copies and near copies are reduced to one document, the
languages are mixed to their target shares, and what is left is encoded.  Each
stage's result is written below the session's checkpoint folder and read again,
so a later failure repeats one stage only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import exact_dedup, mixing, near_dedup, pieces, toxicity
from loglens.llm.common import stored
from loglens.llm.queries import LANGUAGE_TARGETS, PIECE_MODEL, tokenizer_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not call toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, rarer languages more often, to reach the target shares."""
    return mixing.mixed_documents(docs, docs, LANGUAGE_TARGETS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, beside its other columns.

    The text is left out: the ids decode to exactly that text.
    """
    with open(tokenizer_path(PIECE_MODEL), "rb") as file:
        model = file.read()
    return pieces.encode_pieces(docs, model).select("doc.*", "n_pieces", "pieces")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_languages),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
