"""URL filters that see through redirects: what is decided for one address holds for its
aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.graph import connected_components

#: Tags that name a page's other address, which is the group.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, from the first :// on, and the path up to a query or
    fragment.  Both are empty for null and for text without ://."""
    part = lambda n: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def html_aliases(pages: DataFrame) -> DataFrame:
    """(url, alias) for pages that name a canonical address or refresh to another one.
    Addresses that begin with a slash are on the page's host; other relative ones are
    left out."""
    found = pages.select("url", F.explode(F.array(
        *(F.regexp_extract("html", p, 1) for p in (CANONICAL, REFRESH)))).alias("to"))
    site = F.regexp_extract("url", "(?s)^.*?://[^/?#]*", 0)
    return (found.withColumn("alias", F.when(F.col("to").startswith("//"), F.concat(F.lit("https:"), "to"))
                             .when(F.col("to").startswith("/"), F.concat(site, "to")).otherwise(F.col("to")))
            .where("url is not null and contains(alias, '://')").select("url", "alias"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, host, path, rule, verdict) for each row of ``urls`` (url, unique), null where
    no rule fits.

    ``rules``: rule, such as ``example.org/private/``, and verdict, allow or block.  A rule
    fits its host and all subdomains where the path begins with the rule's.  The longest
    wins; of equal ones, allow."""
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumns({"host": host, "path": path})
    rules = rules.select("rule", "verdict", F.regexp_extract("rule", "^[^/]*", 0).alias("at"),
                         F.regexp_extract("rule", "^[^/]*(.*)$", 1).alias("begins"))
    labels = F.split("host", "\\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    best = (urls.select("url", "path", F.explode(above).alias("at")).join(rules, "at").where("startswith(path, begins)")
            .groupBy("url").agg(F.min(F.struct((-F.length("rule")).alias("n"), "verdict", "rule")).alias("best")))
    return urls.join(best, "url", "left").select("url", "host", "path", "best.rule", "best.verdict")


def url_verdicts(pages: DataFrame, aliases: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` without html, with host, path, rule, verdict and by_alias.

    A rule decides for the addresses it fits.  ``aliases`` (two address columns) are
    redirects and canonical links in either direction; addresses connected by them, through
    any number of steps, are one page under several names.  Where no rule fits, a page is
    allowed if a rule allows any of its names, else blocked if a rule blocks any, else
    allowed.  Null addresses fit no rule and have no alias.  Existing columns of those names
    are replaced."""
    a, b = aliases.columns
    links = aliases.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    named = F.coalesce("url", F.lit(""))
    every = pages.select(named.alias("url")).union(links.select("a")).union(links.select("b")).distinct()
    judged = match_rules(every, rules).join(connected_components(links), F.col("url") == F.col("node"), "left")
    groups = (judged.where("component is not null and verdict is not null").groupBy("component")
              .agg(F.min("verdict").alias("others")))  # allow comes before block
    judged = judged.join(groups, "component", "left").select(
        F.col("url").alias("_url"), "host", "path", "rule", F.coalesce("verdict", "others", F.lit("allow")).alias("verdict"),
        (F.col("verdict").isNull() & F.col("others").isNotNull()).alias("by_alias"))
    own = [c for c in pages.columns if c not in ("html", "host", "path", "rule", "verdict", "by_alias")]
    return pages.select(*own, named.alias("_url")).join(judged, "_url").drop("_url")
