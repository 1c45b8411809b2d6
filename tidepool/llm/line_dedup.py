"""Removing lines that most pages of a site share.

Navigation, notices and footers recur on the pages of one site, but not elsewhere.  For
each site, the pages holding a line are divided by the pages of the site; lines above a
ratio are boilerplate there and go from its pages.  Copies of a page count once, and a page
that would lose most of its text is a variant of others rather than framed by boilerplate:
it stays whole, for near-duplicate removal to judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import written

RATIO = 0.05
MIN_PAGES = 5


def lines_of(text: Column) -> Column:
    """The lines of a text; a null text has none."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines the same: a 64-bit hash, surrounding blanks aside; null if blank."""
    bare = F.trim(line)
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate(pages: DataFrame, site_col: str, text_col: str = "text", ratio: float = RATIO,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """Per ``site``, the keys of its boilerplate lines as one array, ``keys``.

    A line must be on more than ``ratio`` of the site's pages and on ``min_pages`` at least;
    pages with the same lines, blank ones aside, are one page.
    A site has at most ``1 / ratio`` times as many such lines as its mean page has lines,
    so the arrays stay small.
    """
    keys = F.array_compact(F.array_distinct(F.transform(lines_of(F.col(text_col)), line_key)))
    distinct = written(pages.select(F.col(site_col).alias("site"), keys.alias("keys")).where("site is not null").distinct())
    counts = (distinct.select("site", F.explode("keys").alias("key"))
              .groupBy("site", "key").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_pages))
    totals = distinct.groupBy("site").agg(F.count(F.lit(1)).alias("n_pages"))
    return (counts.join(totals, "site").where(F.col("n") > ratio * F.col("n_pages"))
            .groupBy("site").agg(F.collect_list("key").alias("keys")))


def n_chars(lines: Column) -> Column:
    """Characters of some lines, surrounding blanks aside."""
    return F.aggregate(lines, F.lit(0), lambda n, line: n + F.char_length(F.trim(line)))


def drop_boilerplate(pages: DataFrame, site_col: str, text_col: str = "text", **options) -> DataFrame:
    """``pages`` with boilerplate lines removed from the text, and ``n_lines``, ``n_dropped``.

    Blank lines stay.  Pages without a site keep every line, and so do those that consist of
    boilerplate for more than half of their characters; null texts stay null and have no
    lines.  The two counts replace columns of the same names.
    """
    found = written(boilerplate(pages, site_col, text_col, **options))
    rows = pages.select(F.struct("*").alias("row"), F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    rows = rows.join(found, "site", "left").withColumn("lines", F.when(F.col("text").isNotNull(), lines_of(F.col("text"))).otherwise(F.array().cast("array<string>")))
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("keys", line_key(line)), F.lit(False)))
    rows = rows.withColumn("kept", F.when(F.col("keys").isNotNull(), kept))
    framed = F.col("text").isNotNull() & F.coalesce(2 * n_chars(F.col("kept")) >= n_chars(F.col("lines")), F.lit(False))
    rows = rows.withColumn("kept", F.when(framed, F.col("kept")))
    made = {text_col: F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(F.col("text")),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.coalesce(F.size("lines") - F.when(F.col("kept").isNotNull(), F.size("kept")), F.lit(0)).cast("long")}
    return rows.select(*[made.pop(c, F.col("row")[c]).alias(c) for c in pages.columns], *[column.alias(c) for c, column in made.items()])
