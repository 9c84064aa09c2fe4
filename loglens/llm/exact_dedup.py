"""Exact duplicates by distributed radix partitioning on successive bytes.

A text is read as its length followed by its bytes, without ASCII blanks.  The
first pass splits all documents by length and leading bytes; most groups are
then single documents and leave.  The rest are split by the next, ever longer
stretch of bytes until each group is a single document or has no bytes left,
which makes its texts equal: no digest decides.  Counting per group combines
within each task first, and the joins that hand out group numbers are plain
shuffle joins whose hot keys adaptive execution splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored

BLANKS = " \t\n\x0b\x0c\r"
#: Bytes compared in the first pass, in the second, and the factor from then on.
FIRST_BYTES, NEXT_BYTES, GROWTH = 32, 16_384, 16


def normalised(text: Column) -> Column:
    """UTF-8 bytes of the text without ASCII blanks; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "").cast("binary")


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Group documents whose texts are equal without ASCII blanks.

    Returns a row for each input row: ``doc`` (a struct of the input columns),
    ``keep_id`` (id of the row that stays), ``group_size`` and ``kept``.  The
    row with the most code points in its original text stays, then the smallest
    id; rows without an id come last.  Exactly one row of a group is kept, also
    among fully repeated rows.  Null and blank texts form one group.  An empty
    table gives an empty result.
    """
    source = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    body = normalised(F.col("doc")[text])
    keyed = source.select("doc", F.octet_length(body).alias("size"),
                          F.substring(body, 1, FIRST_BYTES).alias("head"))
    shared = (keyed.groupBy("size", "head").agg(F.count("*").alias("n"))
              .where("n > 1").select("size", "head", F.lit(True).alias("shared")))
    rows = stored(keyed.join(shared, ["size", "head"], "left")
                  .select(F.monotonically_increasing_id().alias("row"), "*"), "copies")

    members = rows.where("shared").select(
        "row", "size", F.col("head").alias("group"),
        F.substring(body, FIRST_BYTES + 1, 2**31 - 1).alias("rest"))
    equal, done, width = [], FIRST_BYTES, NEXT_BYTES
    longest = rows.where("shared").agg(F.max("size")).first()[0]
    while longest is not None:
        piece = members.withColumn("piece", F.substring("rest", 1, width))
        keys = ["size", "group", "piece"]
        parts = (piece.groupBy(*keys).agg(F.count("*").alias("n"), F.min("row").alias("next"))
                 .where("n > 1").drop("n"))
        split = stored(piece.join(parts, keys).select(
            "row", "size", F.col("next").alias("group"),
            F.substring("rest", width + 1, 2**31 - 1).alias("rest")), "split")
        done += width
        equal.append(split.where(F.col("size") <= done).select("row", "group"))
        if longest <= done:
            break
        members, width = split.where(F.col("size") > done), width * GROWTH

    alone = [F.col("doc")[doc_id].alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
             F.lit(True).alias("kept")]
    single = rows.where("shared is null").select("doc", *alone)
    if not equal:
        return single
    grouped = reduce(DataFrame.union, equal)
    order = F.struct((-F.length(F.coalesce(F.col("doc")[text], F.lit("")))).alias("chars"),
                     F.col("doc")[doc_id].isNull().alias("no_id"),
                     F.col("doc")[doc_id].alias("id"), F.col("row"))
    ranked = rows.where("shared").select("row", order.alias("rank")).join(grouped, "row")
    best = ranked.groupBy("group").agg(F.min("rank").alias("best"), F.count("*").alias("n"))
    found = ranked.join(best, "group").select(
        "row", F.col("best.id").alias("found_id"), "n", (F.col("best.row") == F.col("row")).alias("stays"))
    several = rows.where("shared").join(found, "row", "left").select(
        "doc", F.when(F.col("n").isNull(), alone[0]).otherwise(F.col("found_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("stays", F.lit(True)).alias("kept"))
    return single.union(several)


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The input without the copies that ``exact_copies`` does not keep."""
    return exact_copies(docs, text, doc_id).where("kept").select("doc.*")
