"""URL filtering by stated rules and by what labelled pages show about the rest of a site.

Paths of one host form a tree. Segments that vary from page to page become
wildcards, so that pages made by one template share a branch. A branch whose
labelled pages look like those of the branch above takes its share of bad pages;
one that stands out has its own, smoothed by the level above. The tree is followed
as deep as labels differ within a branch. Pages where bad ones prevail are blocked.

A null url or one without ``://`` has an empty host and path and is allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.staging import join_sized, written

#: Verdict, host and path: a rule holds for the host and its subdomains, below the path. The longest rule wins.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

#: Labelled pages that the level above counts for. A segment with as many pages is never a wildcard for its rarity.
PRIOR_PAGES = 20
#: Standard errors between a branch and the level above from which the branch keeps its own share.
MERGE_ERRORS = 2.0
#: Smoothed share of bad pages from which a branch is blocked.
BAD_SHARE = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of the longest rule that fits (``rule``, ``verdict``), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, below in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(below)
        found = F.when(fits, F.struct(F.lit(domain + below).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _smoothed(above: Column) -> Column:
    return (F.col("bad") + PRIOR_PAGES * above) / (F.col("labelled") + PRIOR_PAGES)


def _next_branches(level: DataFrame) -> DataFrame:
    """Where each ``segment`` below a ``branch`` leads (``name``), with the labelled pages and the share there.

    A segment is a wildcard if it holds a digit, or if it has few pages and its
    labels would not turn the verdict.
    """
    counts = [F.sum(c).alias(c) for c in ("pages", "labelled", "bad")]
    above = [F.first(c).alias(c) for c in ("share", "all_labelled")]
    segments = level.groupBy("host", "branch", "segment").agg(*counts, *above)
    turns = (_smoothed(F.col("share")) >= BAD_SHARE) != (F.col("share") >= BAD_SHARE)
    own = (F.col("segment") == "") | (F.greatest("pages", "labelled") >= PRIOR_PAGES) | turns
    segments = written(segments.withColumn("name", F.when(own, F.col("segment")).otherwise("*")), "path-segments")
    share, found = F.col("share"), F.try_divide("bad", "labelled")
    similar = F.abs(found - share) <= MERGE_ERRORS * F.sqrt(F.try_divide(share * (1 - share), F.col("labelled")))
    stays = (F.col("labelled") == 0) | (F.col("labelled") == F.col("all_labelled")) | similar
    branches = segments.groupBy("host", "branch", "name").agg(*counts, *above).select(
        "host", "branch", "name", F.when(stays, share).otherwise(_smoothed(share)).alias("share"),
        F.col("labelled").alias("all_labelled"), F.col("bad").alias("all_bad"),
    )
    return segments.select("host", "branch", "segment", "name").join(branches, ["host", "branch", "name"])


def blocked_paths(places: DataFrame) -> DataFrame:
    """The ``host`` and ``path`` of places where bad pages prevail.

    ``places`` has each host and path once, with its number of ``pages``, of ``labelled`` ones and of ``bad`` ones.
    """
    hosts = written(places.groupBy("host").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).where("labelled > 0"),
                    "labelled-hosts")
    general = hosts.agg(F.try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
    hosts = hosts.select("host", _smoothed(F.lit(general)).alias("share"), F.col("labelled").alias("all_labelled"), F.col("bad").alias("all_bad"))
    level = join_sized(places, written(hosts, "host-shares"), ["host"], "inner").withColumn("branch", F.lit(""))
    segments = F.split(F.regexp_replace("path", "^/|/$", ""), "/")
    depth, blocked = 0, []
    while True:
        level = written(level, "path-level")
        goes_on = (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_labelled")) & (F.size(segments) >= depth)
        blocked.append(level.where(~goes_on & (F.col("share") >= BAD_SHARE)).select("host", "path"))
        level = level.where(goes_on)
        if level.isEmpty():
            return reduce(DataFrame.union, blocked)
        segment = F.coalesce(F.get(segments, F.lit(depth)), F.lit(""))
        level = level.withColumn("segment", F.when(segment.rlike("[0-9]"), F.lit("*")).otherwise(segment))
        below = written(_next_branches(level), "path-branches")
        level = join_sized(level.drop("share", "all_labelled", "all_bad"), below, ["host", "branch", "segment"], "inner")
        level = level.withColumn("branch", F.concat_ws("/", "branch", "name")).drop("segment", "name")
        depth += 1


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=RULES) -> DataFrame:
    """Pages with ``host``, ``path``, the fitting ``rule`` (or null) and the ``verdict``.

    ``labelled`` holds known pages: ``url`` and ``bad`` (0 or 1).
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    known = labelled.select(host.alias("host"), path.alias("path"), "bad")
    parts = pages.withColumn("host", host).withColumn("path", path)
    seen = parts.select("host", "path", F.lit(1).alias("page"), F.lit(None).cast("int").alias("bad"))
    places = seen.union(known.select("host", "path", F.lit(0), F.col("bad").cast("int"))).groupBy("host", "path").agg(
        F.sum("page").alias("pages"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    blocked = written(blocked_paths(written(places, "places")).withColumn("_blocked", F.lit(True)), "blocked-paths")
    judged = join_sized(parts, blocked, ["host", "path"], "left").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("_blocked"), F.lit("block")).otherwise(F.lit("allow"))
    return (
        judged.withColumn("rule", F.col("_rule.rule"))
        .withColumn("verdict", F.coalesce(F.col("_rule.verdict"), learned))
        .drop("_rule", "_blocked")
    )
