"""Paths that visitors take through the site."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ranking import DEFAULT_BLOCK_ROWS, dense_rank_within
from loglens.operators.sessions import request_visits
from loglens.sources.sinks import kept

VISIT = ["host", "visit"]
REQUEST_ORDER = ["ts", "file_name", "line_no"]


def _pages_in_order(requests: DataFrame) -> DataFrame:
    """Endpoints of all visits, numbered visit by visit; blank ones and reloads are passed over.

    Visits of a single request hold no path and are left out first.
    """
    earlier = Window.partitionBy("host", "slot").orderBy(*REQUEST_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    named = F.when(F.col("endpoint") != "", F.col("endpoint"))
    before = F.coalesce(F.last(named, ignorenulls=True).over(earlier), "slot_before")
    moved = requests.where("visit_requests > 1").withColumn("before", before).where(
        "endpoint != '' and (before is null or before != endpoint)")
    order = [*VISIT, *REQUEST_ORDER]
    return dense_rank_within(moved.select(*order, "endpoint"), [], [F.col(c) for c in order], "place", "bigint")


def _steps(pages: DataFrame, longest: int, block: int) -> DataFrame:
    """For each page, ``steps``: it and those that follow it in its visit, up to ``longest`` in all.

    A visit is cut into blocks of places, so that however long it is, no task gathers
    it.  The first pages of a block are also sent to the block before, where paths
    that reach into them start.
    """
    home = F.floor(F.col("place") / block)
    blocks = F.when(F.col("place") % block < longest - 1, F.array(home, home - 1)).otherwise(F.array(home))
    onward = Window.partitionBy("block", *VISIT).orderBy("place").rowsBetween(0, longest - 1)
    return pages.select(*VISIT, "place", "endpoint", F.explode(blocks).alias("block")).select(
        *VISIT, "place", "block", F.collect_list("endpoint").over(onward).alias("steps")).where(
            home == F.col("block")).select(*VISIT, "steps")


def click_paths(logs: DataFrame, longest: int = 5, least_visits: int = 2, least_share: float = 0.001,
                block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Lists of 2 to ``longest`` endpoints that directly follow each other in many visits.

    A path must occur in ``least_visits`` visits and in ``least_share`` of those that
    contain any path; each visit counts once.  Paths are counted from short to long:
    one can only be common if it goes on from a common one.  No task gathers more than
    about ``block`` pages of a visit; ``block`` must not be below ``longest``.
    """
    pages = _pages_in_order(request_visits(logs))
    steps = kept(_steps(pages, longest, block).where(F.size("steps") >= 2), "visit-steps")
    least = max(float(least_visits), least_share * steps.select(*VISIT).distinct().count())
    found = []
    for length in range(2, longest + 1):
        path = F.slice("steps", 1, length)
        common = kept(steps.where(F.size("steps") >= length).select(*VISIT, path.alias("path")).distinct()
                      .groupBy("path").agg(F.count("*").alias("visits")).where(F.col("visits") >= least), "common-paths")
        steps = steps.join(common.select("path"), path == F.col("path"), "left_semi")
        found.append(common)
    return reduce(DataFrame.unionByName, found)
