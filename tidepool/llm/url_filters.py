"""URL filters: explicit rules first, then templates of paths learned per host.

A site's paths form a tree.  Segments that vary too much become wildcards, branches that
look alike below their first segment are merged, and the resulting templates are judged by
the share of their urls that are bad, unlabelled ones counting as an average labelled url.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import written

#: Verdict, host and path of each rule; a rule holds for the host and all hosts below it.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MOST_LITERALS = 16
PURITY = 0.9
PRIOR_URLS = 10


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty if the url is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct ``verdict, rule``; null if none does."""
    fits = [F.when(((host == of) | F.endswith(host, F.lit("." + of))) & F.startswith(path, F.lit(start)),
                   F.struct(F.lit(verdict).alias("verdict"), F.lit(of + start).alias("rule")))
            for verdict, of, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits)


def templates(urls: DataFrame, most_literals: int = MOST_LITERALS) -> DataFrame:
    """Per ``host`` and ``shape`` of a path: its ``branch`` and ``tail`` in the template tree.

    ``urls`` has ``host, shape, n``; a shape is the path with ``#`` for each run of digits.
    At a depth where a host has more than ``most_literals`` different segments, they all
    become ``*``.  A branch is merged into ``*`` if the tails below it are spread as over
    the whole host, by a chi-square test at about three standard deviations.
    """
    segments = urls.select("host", F.posexplode(F.split("shape", "/")).alias("depth", "segment"))
    wide = (segments.distinct().groupBy("host", "depth").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_literals)
            .groupBy("host").agg(F.collect_set("depth").alias("wide")))
    general = F.transform(F.split("shape", "/"), lambda s, i: F.when(F.array_contains("wide", i), "*").otherwise(s))
    placed = written(urls.join(wide, "host", "left").withColumn("wide", F.coalesce("wide", F.array().cast("array<int>")))
                     .withColumn("path", general)
                     .select("host", "shape", "n", F.coalesce(F.get("path", F.lit(1)), F.lit("")).alias("branch"),
                             F.array_join(F.slice("path", 3, F.greatest(F.size("path"), F.lit(1))), "/").alias("tail")))
    tails = placed.groupBy("host", "tail").agg(F.sum("n").alias("n_tail"))
    hosts = tails.groupBy("host").agg(F.sum("n_tail").alias("n_host"), F.count(F.lit(1)).alias("n_tails"))
    cells = placed.groupBy("host", "branch", "tail").agg(F.sum("n").alias("n"))
    spread = (cells.join(tails, ["host", "tail"]).groupBy("host", "branch")
              .agg(F.sum("n").alias("n_branch"), F.sum(F.col("n") * F.col("n") / F.col("n_tail")).alias("squares"))
              .join(hosts, "host"))
    chi_square = F.col("squares") * F.col("n_host") / F.col("n_branch") - F.col("n_branch")
    freedom = F.col("n_tails") - 1
    alike = spread.where(chi_square <= freedom + 3 * F.sqrt(2 * freedom)).select("host", "branch", F.lit("*").alias("merged"))
    return (placed.join(alike, ["host", "branch"], "left")
            .select("host", "shape", F.coalesce("merged", "branch").alias("branch"), "tail"))


def judge(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
          rules: Sequence[tuple[str, str, str]] = RULES, purity: float = PURITY) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and ``template``.

    Urls that a rule decides are the labelled ones.  A template is blocked if the bad share
    of its urls reaches ``purity``.  Its unlabelled urls, and ``PRIOR_URLS`` more, count with
    the bad share of all labelled urls, so more pages of the same mix do not turn a verdict
    against the unlabelled ones.  A template without labelled urls is allowed.
    Repeated pages each count; null or malformed urls have empty parts and are allowed.
    """
    host, path = url_parts(F.col(url_col))
    parts = (pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
             .withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
             .withColumn("shape", F.regexp_replace("path", "[0-9]+", "#")))
    bad = (F.col("_rule.verdict") == "block").cast("long")
    shapes = written(parts.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("n"), F.count("_rule").alias("n_labelled"),
                                                        F.coalesce(F.sum(bad), F.lit(0)).alias("n_bad")))
    labelled, n_bad = shapes.agg(F.sum("n_labelled"), F.sum("n_bad")).first()
    prior = n_bad / labelled if labelled else 0.0
    tree = shapes.join(templates(shapes.select("host", "shape", "n")), ["host", "shape"])
    unknown = F.sum(F.col("n") - F.col("n_labelled")) + PRIOR_URLS
    judged = tree.groupBy("host", "branch", "tail").agg(
        F.when(F.sum("n_labelled") > 0, (F.sum("n_bad") + prior * unknown) / (F.sum("n_labelled") + unknown)).alias("bad_share"))
    known = written(tree.select("host", "shape", "branch", "tail").join(judged, ["host", "branch", "tail"])
                    .select("host", "shape", F.concat_ws("/", "host", "branch", "tail").alias("template"), "bad_share"))
    return parts.join(known, ["host", "shape"]).select(
        F.col(id_col), "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when((F.col("host") != "") & F.coalesce(F.col("bad_share") >= purity, F.lit(False)), "block").otherwise("allow")).alias("verdict"),
        "template")
