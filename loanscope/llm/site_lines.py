"""Remove a site's boilerplate lines from its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.tables import stored

#: A line on a larger share of a site's pages than this is boilerplate.
MAX_SHARE = 0.05
#: A line must be on so many pages of a site to recur at all.
MIN_PAGES = 3


def _key(line):
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the keys of the lines found on more than ``max_share`` of its pages.

    A site can have at most (mean lines per page / ``max_share``) such lines,
    so its list stays short however many pages it has.
    """
    keys = F.array_distinct(F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), _key))
    # Copies of a page count once, or the whole text of a page that is often copied would look like boilerplate.
    pages = (docs.select(F.coalesce(F.col(site), F.lit("")).alias("site"), F.xxhash64(text).alias("page"), keys.alias("keys"))
             .dropDuplicates(["site", "page"]))
    totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    found = (pages.select("site", F.explode("keys").alias("line"))
             .groupBy("site", "line").agg(F.count("*").alias("line_pages"))
             .where(F.col("line_pages") >= min_pages))
    return (found.join(totals, "site")
            .where(F.col("line_pages") > max_share * F.col("site_pages"))
            .groupBy("site").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and columns ``n_lines`` and ``n_dropped``.

    A line's share is the number of the site's pages that hold it, once or
    often, divided by the number of the site's pages; equal pages count as one.
    Lines are compared without outer spaces.  Pages without a site count as one site.  Blank lines
    stay.  A null text stays null, with zero lines.  Every input row and column is returned; columns named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    lists = stored(boilerplate_lines(docs, site, text, max_share, min_pages))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.coalesce(F.col(site), F.lit("")).alias("site"),
                         F.split(F.col(text), "\n").alias("lines"))
    joined = packed.join(lists, "site", "left")
    kept = F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: (F.trim(x) == "") | ~F.array_contains("boilerplate", _key(x))))
    counted = joined.select("row", "lines", kept.alias("kept"))
    columns = [F.array_join("kept", "\n").alias(c) if c == text else F.col("row").getField(c).alias(c)
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    size = F.coalesce(F.size("lines"), F.lit(0))
    return counted.select(*columns, F.greatest(size, F.lit(0)).cast("long").alias("n_lines"),
                          F.greatest(size - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"))
