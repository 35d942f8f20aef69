"""Allow and block rules for urls that also reach a page's other addresses.

The longest rule that fits a url decides it. A blocked page often answers at
further addresses that no rule names: they redirect to it, or name it as
their canonical address. Connected components over these links find all
addresses of a page. An address without a rule is blocked if another address
of its page is blocked by a rule and none is allowed by one; an explicit
allow thus takes precedence. Whatever is left is allowed.

Defined cases: a url that is NULL or has no ``://`` has an empty host and
path, no rule and no aliases, and is allowed; repeated pages are judged
alike; a NULL html has no links; an empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

#: From the first :// on: the host, the path, and what a server gets besides.
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["'][^"'>]*?url\s*=\s*([^"'\s>]+)"""


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, group), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return _part(url, 2)


def address(url: Column) -> Column:
    """What identifies a url to its server: host, path and query; NULL without a host."""
    host = host_of(url)
    return F.when(host != "", F.concat(host, path_of(url), _part(url, 3)))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or NULL."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        here = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        fits = F.when(here, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fits)
    return fits


def resolved(link: Column, url: Column) -> Column:
    """The full url that ``link`` means in the page at ``url``."""
    host, path = F.concat(F.lit("http://"), host_of(url)), path_of(url)
    folder = F.when(path == "", "/").otherwise(F.regexp_replace(path, "[^/]*$", ""))
    full = (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(host, link))
        .when(link.startswith("?"), F.concat(host, path, link))
        .when(link.startswith("#"), url)
        .otherwise(F.concat(host, folder, link))
    )
    steps = F.split(F.regexp_replace(path_of(full), r"(/\.\.?)$", "$1/"), "/")
    taken = F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.concat(F.lit("http://"), host_of(full), F.array_join(taken, "/"), _part(full, 3))


def alias_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` addresses of all redirects and canonical links in the pages' HTML."""
    targets = F.concat(*[F.regexp_extract_all("html", F.lit(kind), F.lit(1)) for kind in (_CANONICAL, _REFRESH)])
    links = pages.select("url", F.explode(targets).alias("link")).filter("link != ''")
    target = address(resolved(F.col("link"), F.col("url")))
    return links.select(address(F.col("url")).alias("source"), target.alias("target")).dropna()


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``host``, ``path``, fitting ``rule`` and ``verdict`` of each page's url."""
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
    judged = judged.withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    members = connected_components(alias_links(pages), "source", "target")
    named = F.concat(F.lit("http://"), F.col("node"))
    explicit = fitting_rule(host_of(named), path_of(named), rules)["verdict"]
    blocked = (
        members.withColumn("explicit", explicit)
        .groupBy("component")
        .agg(F.max(F.col("explicit") == "block").alias("block"), F.max(F.col("explicit") == "allow").alias("allow"))
        .filter("block and not allow")
    )
    inherited = members.join(blocked, "component").select(F.col("node").alias("address"), F.lit("block").alias("inherited"))
    return judged.join(inherited, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict"),
    )


def url_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts for the whole pages table."""
    return judge(spark.read.parquet(f"{source_dir}/pages.parquet"))
