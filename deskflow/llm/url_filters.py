"""URL filters that follow redirects and canonical links.

A list of allow and block rules decides the addresses that it names. Addresses
joined by redirects or canonical links are aliases of one page, so a block also
holds for the aliases of a blocked address. An explicit allow takes precedence: over
a block that only reaches an address through its aliases, and for all aliases that no
rule names.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.llm.components import connected_components


class Rule(NamedTuple):
    """A verdict (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """From the first :// up to a slash, question mark, hash or the end, ASCII letters lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """A URL without scheme, fragment and closing slash: the same page for any server."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.nullif(F.concat(url_host(url), F.regexp_replace(rest, "/$", "")), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Number of the rule that fits best, or null: the longest one, allow before block if as long."""
    best = F.lit(None).cast("int")
    order = sorted(range(len(rules)), key=lambda i: (len(rules[i].host + rules[i].path), rules[i].verdict == "allow"))
    for i in order:
        fits = ((host == rules[i].host) | host.endswith("." + rules[i].host)) & path.startswith(rules[i].path)
        best = F.when(fits, F.lit(i)).otherwise(best)
    return best


def _of_rule(number: Column, values: Sequence[str]) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), number) if values else F.lit(None).cast("string")


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) of the canonical links and refresh redirects that pages declare in their HTML.

    Targets that start with a slash are completed with the page's own host; other
    relative targets are left out.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    canonical = F.regexp_extract(html, r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    target = F.col("target")
    whole = (F.when(target.startswith("//"), F.concat(F.lit("http:"), target))
             .when(target.startswith("/"), F.concat(F.lit("http://"), url_host(F.col("source")), target))
             .otherwise(target))
    return (pages.select(F.col("url").alias("source"), F.explode(F.array(canonical, refresh)).alias("target"))
            .filter("source is not null and target <> ''").withColumn("target", whole).filter(target.contains("://")))


def judge_pages(pages: DataFrame, redirects: DataFrame | None, rules: Sequence[Rule]) -> DataFrame:
    """The verdict on every page's URL.

    Returns page_id, host, path, rule (host and path of the rule that names the URL,
    else null), verdict and by_alias, true where a block came from an alias.
    ``redirects`` may hold (source, target) URLs; links that the pages declare are added.

    Without a rule a page is blocked if an alias is blocked and none is allowed by
    name. A null URL or one without :// has an empty host and path, no aliases, and
    is allowed. Repeated pages each get their row; an empty table gives none.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    ends = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b"))
    url = F.col("url")
    said = _of_rule(matching_rule(url_host(url), url_path(url), rules), [r.verdict for r in rules])
    named = (links.select(F.explode(F.array("source", "target")).alias("url"))
             .select(address(url).alias("node"), said.alias("said")).filter("node is not null")
             .join(connected_components(ends), "node", "left").withColumn("component", F.coalesce("component", "node")))
    blocked = (named.groupBy("component")
               .agg(F.bool_or(F.col("said") == "block").alias("block"), F.bool_or(F.col("said") == "allow").alias("allow"))
               .filter("block and not coalesce(allow, false)").select("component"))
    aliases = (named.join(blocked, "component", "left_semi").select(F.col("node").alias("address")).distinct()
               .withColumn("alias_blocked", F.lit(True)))
    judged = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                           address(F.col("url")).alias("address"))
              .withColumn("number", matching_rule(F.col("host"), F.col("path"), rules))
              .join(aliases, "address", "left"))
    by_alias = F.col("number").isNull() & F.col("alias_blocked").isNotNull()
    return judged.select(
        "page_id", "host", "path", _of_rule(F.col("number"), [r.host + r.path for r in rules]).alias("rule"),
        F.when(by_alias, "block").otherwise(
            F.coalesce(_of_rule(F.col("number"), [r.verdict for r in rules]), F.lit("allow"))).alias("verdict"),
        by_alias.alias("by_alias"))
