"""URL allow/block filtering that propagates verdicts to a page's aliases.

Redirects and canonical links group URLs into alias classes (connected components). A URL that
matches a rule gets that rule's verdict. An unmatched URL is blocked if its class contains a blocked
URL and no explicitly allowed one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    every,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    trim,
    when,
)

from holdfast.llm.components import connected_components, with_component
from holdfast.llm.urls import normalize_url, extract_host, extract_path, resolve_url
from holdfast.operators.frames import from_records, union_all
from holdfast.schema import STRING, record
from holdfast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Comments and scripts are matched too, so that any tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^[\s\d.]*+[;,]\s*+(?:url\s*+=\s*+)?["']?([^"']*)"""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a small collection of (verdict, host, path) rules."""
    schema = record(verdict=STRING, host=STRING, path=STRING)
    return from_records(
        spark, [dict(zip(schema.names, rule)) for rule in rules], schema
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return (source, target) for each canonical link and meta refresh in the pages' HTML."""
    tags = array_remove(regexp_extract_all("html", lit(_TAG_PATTERN), 1), "")
    is_canonical = col("tag").ilike("link%") & _extract_attribute("rel").rlike(
        r"(?i)\bcanonical\b"
    )
    is_refresh = col("tag").ilike("meta%") & _extract_attribute("http-equiv").ilike(
        "refresh"
    )
    target = when(is_canonical, _extract_attribute("href")).when(
        is_refresh,
        regexp_extract(_extract_attribute("content"), _REFRESH_TARGET_PATTERN, 1),
    )
    return (
        pages.select(col("url").alias("source"), explode(tags).alias("tag"))
        .select("source", trim(replace(target, lit("&amp;"), lit("&"))).alias("target"))
        .where(col("target") != "")
        .withColumn("target", resolve_url(col("source"), col("target")))
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, alias_class) for each (page_id, url, html) row.

    A (verdict, host, path) row in `rules` matches URLs on that host or any subdomain whose path
    starts with the rule's path. The longest rule takes precedence, with ties resolved to allow.
    Rules with no host, or with a verdict other than allow or block, are ignored. `redirects` adds a
    crawler's (source, target) pairs to the links extracted from the HTML. A URL can propagate its
    verdict even if it is not in `pages`.

    A URL that is null or has no `://` gets an empty host and path and no alias class, and is
    allowed. Null HTML yields no links. Duplicate rows get identical results, other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = materialize(links)
    components = connected_components(
        links.select([normalize_url(col(name)).alias(name) for name in links.columns])
    )
    link_urls = links.select(explode(array("source", "target")).alias("url"))
    verdicts = _match_rules(union_all([pages.select("url"), link_urls]), rules)
    verdicts = verdicts.withColumn("address", normalize_url(col("url")))
    urls = materialize(
        with_component(verdicts, "address", components, "alias_class").drop("address")
    )
    blocked_classes = materialize(
        urls.dropna(subset="verdict")
        .groupBy("alias_class")
        .agg(every(col("verdict") == BLOCK).alias("blocked"))
        .where("blocked")
    )
    inherited_verdict = when(col("blocked"), BLOCK).otherwise(ALLOW)
    return (
        pages.select("page_id", "url")
        .join(urls, "url", "left")
        .join(blocked_classes, "alias_class", "left")
        .select(
            "page_id",
            extract_host(col("url")).alias("host"),
            extract_path(col("url")).alias("path"),
            "rule",
            coalesce("verdict", inherited_verdict).alias("verdict"),
            "alias_class",
        )
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct URL's best rule and verdict, using an equi-join on host suffixes."""
    rules = rules.where(col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        extract_host(concat(lit("://"), "host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = array(
        [substring_index("host", ".", -n) for n in range(1, max_labels + 1)]
    )
    rule = concat("suffix", "prefix")
    priority = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    join_condition = (col("ending") == col("suffix")) & startswith("path", "prefix")
    return (
        urls.withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        .withColumn("ending", explode(array_distinct(suffixes)))
        .join(rules, join_condition, "left")
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _extract_attribute(name: str) -> Column:
    value = regexp_extract("tag", rf"""(?i)\s{name}\s*+=\s*+("[^"]*"|'[^']*'|\S+)""", 1)
    return btrim(value, lit("\"'"))
