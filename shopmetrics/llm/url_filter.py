"""Allow and block web pages by URL, with decisions shared among aliases."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.storage import stored
from shopmetrics.operators.graph import components


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  # "allow" or "block"

    def __str__(self) -> str:
        return self.host + self.path


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host, path and query. All are empty for a null and for a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
    host, path, query = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2, 3))
    return _lower(host), path, query


def matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    fits = [
        F.when(
            ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path)),
            F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: len(str(rule)), reverse=True)
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def alias_key(url: Column) -> Column:
    """What a site redirects to one address: scheme, default port, fragment and a final slash make no difference."""
    host, path, query = url_parts(url)
    return F.concat(F.regexp_replace(host, ":(80|443)$", ""), F.regexp_replace(path, "/+$", ""), query)


def declared_targets(url: Column, html: Column) -> Column:
    """Absolute addresses that a page names as its canonical link or redirects to."""
    attribute = r"""\s*=\s*["']?\s*"""
    canonical = F.regexp_extract(html, rf"(?is)<link\b(?=[^>]*\brel{attribute}canonical\b)[^>]*>", 0)
    refresh = F.regexp_extract(html, rf"(?is)<meta\b(?=[^>]*\bhttp-equiv{attribute}refresh\b)[^>]*>", 0)
    found = (
        F.regexp_extract(canonical, rf"(?is)\bhref{attribute}([^\s\"'>]+)", 1),
        F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?([^\s\"'>]+)", 1),
    )
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(?:[^?#]*/)?", 0)

    def absolute(target: Column) -> Column:
        target = F.replace(target, F.lit("&amp;"), F.lit("&"))
        return (
            F.when(F.contains(target, F.lit("://")), target)
            .when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
            .when(F.startswith(target, F.lit("/")), F.concat(site, target))
            .when(target != "", F.concat(F.regexp_replace(folder, "(?<=[^/:])/?$", "/"), target))
        )

    return F.array_compact(F.array(*map(absolute, found)))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Judge every page by its URL.

    The longest fitting rule decides. A page that no rule fits takes the
    decision of its aliases: pages whose addresses are linked, through any
    number of steps, by redirects and canonical links. One allowed alias is
    enough to allow them; else one blocked alias blocks them; else they are
    allowed. Addresses that pages only name count as aliases too.

    ``pages`` has page_id, url and html. A null URL or one without ``://`` has
    an empty host and path and no aliases; a null html names no links. Repeated
    rows are judged alike. Returns (page_id, host, path, rule, verdict).
    """
    host, path, _ = url_parts(F.col("url"))
    alias = F.when(host != "", alias_key(F.col("url")))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), alias.alias("alias")).withColumn(
        "own", matching_rule(rules, F.col("host"), F.col("path"))
    )
    named = pages.where(host != "").select(
        alias.alias("alias"), F.explode(declared_targets(F.col("url"), F.col("html"))).alias("url")
    )
    target_host, target_path, _ = url_parts(F.col("url"))
    links = stored(
        named.select(
            "alias",
            alias_key(F.col("url")).alias("target"),
            matching_rule(rules, target_host, target_path).alias("own"),
        )
        .where("target <> '' and target <> alias")
        .distinct(),
        "alias-links",
    )
    groups = components(links, "alias", "target").toDF("alias", "group")
    judged = judged.join(groups, "alias", "left").withColumn("group", F.coalesce("group", "alias"))
    targets = links.select(F.col("target").alias("alias"), "own").join(groups, "alias").select("group", "own")
    shared = (
        judged.select("group", "own")
        .union(targets)
        .where("group is not null and own is not null")
        .groupBy("group")
        .agg(F.min("own.verdict").alias("shared"))  # "allow" sorts before "block"
    )
    return judged.join(shared, "group", "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict"),
    )
