"""Importance of pages by the links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.sinks import kept


def site_links(requests: DataFrame, site: str) -> DataFrame:
    """Distinct links from one page of the site to another (``page``, ``endpoint``).

    ``requests`` has endpoint and referrer; only referrers that are ``site`` and a
    path count.  Blank endpoints and links of a page to itself are left out.
    """
    page = F.substring("referrer", len(site) + 1, 1 << 30)
    return requests.where(F.startswith("referrer", F.lit(site + "/"))).select(page.alias("page"), "endpoint").where(
        "endpoint != '' and endpoint != page").distinct()


def page_importance(links: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """PageRank of all pages at either end of ``links``, and how many links lead to each.

    A page without links spreads its importance evenly over all pages, which only
    scales the result.  So each page starts with 1, passes the damped part of what it
    last received along its links, and the sums are divided by their total.  Rounds end
    when no page still receives more than ``tolerance`` of what it has.

    Every round joins by merging sorted rows: a broadcast would bring the table of pages
    or links to the driver anew each time.
    """
    links = kept(links, "links")
    links_out = links.groupBy("page").agg(F.count("*").alias("links_out"))
    shares = kept(links.join(links_out.hint("merge"), "page").select(
        "page", "endpoint", (damping / F.col("links_out")).alias("share")), "link-shares")
    pages = links.select("page").union(links.select("endpoint")).distinct()
    links_in = links.groupBy(F.col("endpoint").alias("page")).agg(F.count("*").alias("links_in"))
    now = kept(pages.join(links_in.hint("merge"), "page", "left").select(
        "page", F.coalesce("links_in", F.lit(0)).alias("links_in"), F.lit(1.0).alias("total"), F.lit(1.0).alias("new")), "pages")
    while (now.agg(F.max(F.col("new") / F.col("total"))).first()[0] or 0) > tolerance:
        passed = now.where("new > 0").join(shares.hint("merge"), "page").groupBy(F.col("endpoint").alias("page")).agg(
            F.sum(F.col("new") * F.col("share")).alias("got"))
        got = F.coalesce("got", F.lit(0.0))
        now = kept(now.join(passed.hint("merge"), "page", "left").select(
            "page", "links_in", (F.col("total") + got).alias("total"), got.alias("new")), "pages")
    whole = now.agg(F.sum("total")).first()[0] or 1.0
    return now.select("page", (F.col("total") / whole).alias("importance"), "links_in")
