"""Allow and block rules for URLs, carried over to the other addresses of a page."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectual.llm.components import connected_components


class Rule(NamedTuple):
    """Applies to a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty if there is none."""
    return F.coalesce(F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")), F.lit(""))


def host(url: Column) -> Column:
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """Host, path and query: what two spellings of one address have in common.  Null without a host."""
    where = host(url)
    return F.when(where != "", F.concat(where, F.regexp_extract(_rest(url), r"^[^/?#]*([^#]*)", 1)))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits; allow wins a tie; null if none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "allow"))
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source`` and ``target`` of the canonical links and refresh redirects in the pages' HTML."""
    tags = F.regexp_extract_all(F.col(html_col), F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    tag = pages.select(F.col(url_col).alias("source"), F.explode(tags).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?is)^<link\b.*\brel\s*=\s*[\"']?canonical\b"),
                       F.regexp_extract("tag", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    refresh = F.when(F.col("tag").rlike(r"(?is)^<meta\b.*\bhttp-equiv\s*=\s*[\"']?refresh\b"),
                     F.regexp_extract("tag", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    target = F.replace(F.coalesce(canonical, refresh), F.lit("&amp;"), F.lit("&"))
    scheme, origin = (F.regexp_extract("source", p, 0) for p in (r"^[^:/]*:", r"^[^:/]*://[^/?#]*"))
    folder = F.regexp_extract("source", r"^[^:/]*://[^/?#]*(?:/[^?#]*/|/)?", 0)
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target).when(F.startswith(target, F.lit("//")), F.concat(scheme, target))
            .when(F.startswith(target, F.lit("/")), F.concat(origin, target)).otherwise(F.concat(folder, target)))
    return tag.where(target != "").select("source", full.alias("target"))


def filter_urls(pages: DataFrame, url_col: str = "url", html_col: str | None = "html", redirects: DataFrame | None = None,
                rules: Sequence[Rule] = RULES, default: str = "allow") -> DataFrame:
    """Every row of ``pages`` without ``html_col``, with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  A page without one follows its aliases: the addresses connected with it by
    redirects and canonical links, in either direction and over any number of steps.  If a rule allows one of them
    the page is allowed; else, if a rule blocks one, it is blocked; else ``default`` holds.

    Links come from the HTML (canonical links, refresh redirects) and from ``redirects`` (``source``, ``target``), such as a
    crawler's log.  Aliases need not be pages of the table.  A null url, or one without ``://``, has an empty host and
    path, no rule and no aliases.
    """
    frames = [page_links(pages, url_col, html_col)] if html_col else []
    frames += [redirects.select("source", "target")] if redirects is not None else []
    rows = pages.drop(html_col) if html_col else pages
    rows = rows.withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))})
    rows = rows.withColumn("__own", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(F.col("__own.verdict"), F.lit(default))
    if frames:
        links = frames[0] if len(frames) == 1 else frames[0].union(frames[1])
        groups = connected_components(links.select(address(F.col("source")).alias("src"), address(F.col("target")).alias("dst")))
        spelled = F.concat(F.lit("any://"), F.col("node"))
        own = matching_rule(host(spelled), path(spelled), rules)["verdict"]
        decided = (groups.select("component", own.alias("v")).where("v IS NOT NULL").groupBy("component")
                   .agg(F.min("v").alias("__alias")))  # "allow" comes before "block"
        aliases = groups.join(decided, "component").select(F.col("node").alias("__node"), "__alias")
        rows = rows.join(aliases, address(F.col(url_col)) == F.col("__node"), "left")
        verdict = F.coalesce(F.col("__own.verdict"), F.col("__alias"), F.lit(default))
    return rows.withColumns({"rule": F.col("__own.rule"), "verdict": verdict}).drop("__own", "__node", "__alias")
