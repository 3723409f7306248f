"""URL block and allow rules that also reach a page's aliases."""

from __future__ import annotations

import re
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.components import connected_components
from roadstat.llm.tables import in_small_batches, stored
from roadstat.llm.words import text_slices
from roadstat.sources.tables import table_location

# Verdict, and host and path of the addresses it holds for.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

_TAG = re.compile(r"<(?:link|meta)\b[^>]*>", re.I)
_FIELD = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_REFRESH = re.compile(r"""^\s*[\d.]+\s*[;,]\s*url\s*=\s*['"]?([^'"]+)""", re.I)


def declared_targets(url: str, html: str) -> list[str]:
    """The addresses that a page names as canonical ones or redirects to; invalid ones are left out."""
    targets = []
    for tag in _TAG.findall(html):
        fields = {name.lower(): a or b or c for name, a, b, c in _FIELD.findall(tag)}
        target = None
        if "canonical" in fields.get("rel", "").lower().split():
            target = fields.get("href")
        elif fields.get("http-equiv", "").lower() == "refresh" and (found := _REFRESH.match(fields.get("content", ""))):
            target = found[1]
        if target:
            try:
                targets.append(urljoin(url, unescape(target).strip()))
            except ValueError:
                continue
    return list(dict.fromkeys(targets))


def page_links(pages: DataFrame) -> DataFrame:
    """All redirect and canonical links ``url, target`` declared in the pages themselves."""

    def find(batches):
        for batch in text_slices(batches, "html"):
            links = [(url, target) for url, html in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist())
                     for target in declared_targets(url, html)]
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.string()) for i in range(2)],
                                             names=["url", "target"])

    return in_small_batches(pages).select("url", "html").where("url is not null") \
        .where(F.col("html").rlike(r"(?i)<(link|meta)[^>]*(canonical|refresh)")) \
        .mapInArrow(find, "url string, target string")


def comparable(url: str) -> Column:
    """An address in the form in which equal ones are equal text.

    Scheme and host are in lower case; a default port and the part after ``#``
    are left out; an empty path is ``/``.
    """
    pattern = r"(?s)^\s*([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)([^#]*).*$"
    site = F.regexp_replace(F.lower(F.regexp_extract(url, pattern, 1)),
                            r"(?s)^(?:(http://.*):80|(https://.*):443|(.*[^:/]):)$", "$1$2$3")
    rest = F.rtrim(F.regexp_extract(url, pattern, 2))
    return F.when(F.col(url).rlike(pattern), F.concat(site, F.when(rest.startswith("/"), "").otherwise("/"), rest)) \
        .otherwise(F.substring_index(url, "#", 1))


def address_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct<verdict, rule>``, or null.

    A rule fits its host and all subdomains if the path starts with its path.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name.lower()) | host.endswith("." + name.lower())) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by rules on its address and on those of its aliases.

    Addresses are aliases if redirects or canonical links connect them, over
    any number of steps.  They are compared by :func:`comparable`.  ``redirects``
    (``url, target``) adds links to those that the pages declare.  The longest
    rule that fits the page's own address decides.  Without one, an allowed
    alias allows the page, else a blocked alias blocks it, else it is allowed.

    Returns ``page_id, host, path, rule, verdict`` for every row, repeated ones
    included.  A null address has no aliases and is allowed.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = stored(links.select(comparable("url").alias("a"), comparable("target").alias("b")), "url-links")
    aliases = stored(connected_components(links), "url-aliases")
    host, path = address_parts("node")
    verdict = matching_rule(host, path, rules)["verdict"]
    decided = aliases.select("component", verdict.alias("verdict")).groupBy("component") \
        .agg(F.min("verdict").alias("alias_verdict"))  # allow sorts before block
    inherited = aliases.join(decided.where("alias_verdict is not null"), "component").select("node", "alias_verdict")
    host, path = address_parts()
    return pages.select("page_id", host.alias("host"), path.alias("path"), comparable("url").alias("node")) \
        .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)) \
        .join(inherited, "node", "left") \
        .select("page_id", "host", "path", "match.rule",
                F.coalesce("match.verdict", "alias_verdict", F.lit("allow")).alias("verdict"))


def url_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the ``pages`` table."""
    return judge_urls(spark.read.parquet(table_location(folder, "pages")), RULES)
