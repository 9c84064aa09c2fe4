"""Patterns of log lines, by the pieces that many of them share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.sinks import kept


def line_patterns(lines: DataFrame, least_lines: int = 2, percent: int = 1) -> DataFrame:
    """Group lines by what stays when all pieces but the common ones become ``*``.

    Lines (file_name, line_no, value) are cut at every blank.  A piece is common if
    ``least_lines`` lines and ``percent`` of all have it at the same position, counted
    from the start.  Each pattern comes with its number of lines and the first one as an
    example.
    """
    lines, place = kept(lines, "lines"), ["file_name", "line_no"]
    pieces = lines.select(*place, F.posexplode(F.split("value", " ")).alias("at", "piece"))
    least = max(least_lines, -(-percent * lines.count() // 100))
    common = pieces.groupBy("at", "piece").agg(F.count("*").alias("n")).where(F.col("n") >= least).select(
        "at", "piece", F.lit(True).alias("common"))
    shown = F.when(F.col("common"), F.col("piece")).otherwise("*").alias("shown")
    patterns = pieces.join(common, ["at", "piece"], "left").select(*place, F.struct("at", shown).alias("p")).groupBy(
        *place).agg(F.array_join(F.sort_array(F.collect_list("p"))["shown"], " ").alias("pattern"))
    return patterns.join(lines, place).groupBy("pattern").agg(
        F.count("*").alias("lines"), F.min(F.struct(*place, "value")).alias("first")).select(
            "pattern", "lines", "first.file_name", "first.line_no", F.col("first.value").alias("example"))
