"""Each corpus operator applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, works on whole tables and whole texts
and returns one result row for each document or query.  Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (class_lm, exact_dedup, lexical_search, licenses, mixing, near_dedup, neighbours, pieces,
                         resampling, simhash, token_counts, token_files, toxicity)
from loglens.session import scratch_path

#: Share of tokens that each language should have in a training mix.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
PIECE_MODEL, BYTE_TOKENIZER = "piece_bpe_32k.model", "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", *more)


def _fold(folds: int) -> Column:
    """Number of the document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy stays and how many there are."""
    body = exact_dedup.normalised(F.col("doc.text"))
    return exact_dedup.exact_copies(_texts(spark, data_dir)).select(
        "doc.doc_id", "keep_id", "group_size", "kept", F.sha2(body, 256).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("id") % 50 == 0)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and list what they hold."""
    with open(tokenizer_path(BYTE_TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    path = scratch_path(spark, "token_files")
    token_files.write_token_files(_texts(spark, data_dir), path, tokenizer)
    return token_files.read_token_files(spark, path, token_files.vocabulary_size(tokenizer))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    scores = token_counts.piece_scores(tokenizer_path(PIECE_MODEL))
    return token_counts.count_tokens(_texts(spark, data_dir), scores).select("doc.doc_id", "n_words", "n_tokens")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; one fold of seven is held out from training."""
    docs = _texts(spark, data_dir)
    model = class_lm.train_class_model(docs.where(~F.coalesce(_fold(7) == 2, F.lit(False))))
    return class_lm.score_texts(docs, model).select(
        "doc.doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(_texts(spark, data_dir), size=4).select(
        "doc.doc_id", "n_shingles", "component_id", (F.col("doc.doc_id") == F.col("component_id")).alias("kept"))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate at which each document enters a mix with the target languages."""
    docs = _texts(spark, data_dir, "lang")
    return mixing.mix_to_targets(docs, docs, LANGUAGE_TARGETS).select(
        "doc.doc_id", "tokens", F.map_from_arrays(F.array(*map(F.lit, LANGUAGE_TARGETS)), "posterior").alias("posterior"),
        "rate", "copies")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document with merge-dropout, and the text decoded from them."""
    with open(tokenizer_path(PIECE_MODEL), "rb") as file:
        model = file.read()
    return pieces.decode_pieces(pieces.encode_pieces(_texts(spark, data_dir), model), model).select(
        "doc.doc_id", "n_pieces", "pieces", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of three is held out from training."""
    docs = _texts(spark, data_dir)
    learned = _fold(3) != 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train_toxicity(docs.where(learned), labels.where(learned))
    return toxicity.score_toxicity(docs, model).select(
        "doc.doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licenses.scan_licenses(_texts(spark, data_dir)).select(
        "doc.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return simhash.simhash_groups(_texts(spark, data_dir)).select(
        "doc.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the longer documents, preferring those that resemble the benchmark texts."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resampling.resample_to_target(_texts(spark, data_dir), benchmark).select(
        "doc.doc_id", "n_features", "weight", "score", "rank")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical_search.search(_texts(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
