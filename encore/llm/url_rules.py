"""URL filtering: host and path rules, carried over redirects and canonical links.

A rule allows or blocks a host, its subdomains and the paths below it; the longest rule
that fits decides. A URL without a rule takes the decision of its aliases: pages that
redirect to each other or name the same canonical page form a component, found by
distributed connected components, and one allowed alias outweighs any blocked ones.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.operators.graph import connected_components


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-cased (A-Z) text after the first "://" up to "/", "?" or "#"; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to "?" or "#"; empty without "://"."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of ``rule`` (host and path) and ``verdict`` of the longest fitting rule, else null.

    ``rules`` is configuration of up to some hundred entries: it becomes one expression.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def address(url: Column) -> Column:
    """A URL's host, path and query: what stays when scheme and fragment change."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), path_of(url), query))


def attribute(tag: Column, name: str) -> Column:
    """Value of a tag's first attribute of this name, quoted or not; empty without it."""
    pairs = F.regexp_extract_all(tag, F.lit(r"[^\s\"'=<>/]+\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)"), 0)
    own = F.try_element_at(F.filter(pairs, lambda pair: pair.rlike(rf"(?i)^{name}\s*=")), F.lit(1))
    return F.coalesce(F.regexp_replace(own, r"(?s)^[^=]*=\s*([\"']?)(.*)\1$", "$2"), F.lit(""))


def named_targets(html: Column) -> Column:
    """URLs that a page names as its canonical address or redirects to by a refresh."""
    shown = F.regexp_replace(html, r"(?s)<!--.*?-->", "")
    links = F.regexp_extract_all(shown, F.lit(r"(?i)<(?:link|meta)\b((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"), 1)
    canonical = F.filter(links, lambda a: attribute(a, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"))
    refresh = F.filter(links, lambda a: attribute(a, "http-equiv").rlike(r"(?i)^\s*refresh\s*$"))
    return F.concat(
        F.transform(canonical, lambda a: F.trim(attribute(a, "href"))),
        F.transform(refresh, lambda a: F.regexp_extract(attribute(a, "content"), r"(?i)^[^;,]*[;,]\s*url\s*=\s*[\"']?([^\"'\s]+)", 1)))


#: Character references in an attribute; a name without ";" before "=" or a letter is plain text.
_REFERENCE = re.compile(r"&#?\w+(?:;|(?![\w=]))")


def resolved(url: str | None, target: str) -> str | None:
    """The absolute URL that ``target``, as written in the page at ``url``, stands for."""
    try:
        return urljoin(url or "", _REFERENCE.sub(lambda found: unescape(found[0]), target))
    except ValueError:  # a malformed host
        return None


@F.pandas_udf(StringType())
def _resolved(urls: pd.Series, targets: pd.Series) -> pd.Series:
    return pd.Series([resolved(url, target) for url, target in zip(urls, targets)], dtype=object)


def alias_edges(pages: DataFrame) -> DataFrame:
    """(src, dst) addresses of pages and of the pages that they redirect to or name as canonical.

    Targets may be absolute or relative to the page's URL.
    """
    named = (pages.where(F.col("html").rlike(r"(?i)canonical|http-equiv"))
             .select("url", F.explode(named_targets(F.col("html"))).alias("to")))
    named = named.withColumn("full", _resolved("url", "to"))
    edges = named.select(address(F.col("url")).alias("src"), address(F.col("full")).alias("dst"))
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) of every row of ``pages`` (page_id, url, html).

    Without a fitting rule the verdict is "allow" if an alias is allowed by a rule, else
    "block" if one is blocked, else "allow". A null or malformed URL has neither host nor
    aliases and is allowed.
    """
    url = F.col("url")
    judged = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("_at"))
    judged = judged.withColumn("_own", longest_rule(F.col("host"), F.col("path"), rules))

    aliases = connected_components(alias_edges(pages)).select(F.col("node").alias("_node"), "component")
    parts = aliases.withColumn("_rule", longest_rule(F.regexp_extract("_node", r"^[^/?#]*", 0),
                                                     F.regexp_extract("_node", r"^[^/?#]*([^?#]*)", 1), rules))
    decided = (parts.where("_rule IS NOT NULL").groupBy("component")
               .agg(F.min("_rule.verdict").alias("_inherited")))  # "allow" comes before "block"
    inherited = aliases.join(decided, "component").select("_node", "_inherited")
    return (judged.join(inherited, F.col("_own").isNull() & (F.col("_at") == F.col("_node")), "left")
            .select("page_id", "url", "host", "path", "_own.rule",
                    F.coalesce("_own.verdict", "_inherited", F.lit("allow")).alias("verdict")))
