"""Tests for URL filtering. All URLs and pages are synthetic."""

import re

import pyarrow as pa
from pyspark.sql.functions import col, lit

from holdfast.llm.queries import URL_RULES, url_verdicts
from holdfast.llm.url_filter import (
    extract_declared_links,
    filter_urls,
    build_rule_table,
)
from holdfast.llm.urls import normalize_url
from tests.llm.support import make_df, table, to_sorted_tuples

PAGES_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
LINKS_SCHEMA = {"source": pa.string(), "target": pa.string()}


def reference_url_filter(page_id, url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:])


def make_canonical_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_corpus_verdicts_match_reference(spark, data):
    expected = [
        reference_url_filter(page["page_id"], page["url"])
        for page in table(data, "pages")
    ]
    assert to_sorted_tuples(
        url_verdicts(spark, data).drop("alias_class")
    ) == to_sorted_tuples(expected)


def test_handles_edge_case_urls_and_duplicate_rows(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://ORG/",
        "http://xorg/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/es/1",
        "http://example.org/ES/",
        "http://example.org:80/es/",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://a.com?/de/",
        "x://İ.com/de/#://b.com/fr/",
    ]
    urls += ["http://example.org/en/1\n2", "http://" + "a." * 50_000 + "com/de/"]
    rows = [*enumerate(urls), (7, urls[7]), (None, urls[7])]
    pages_df = make_df(spark, PAGES_SCHEMA, [(*row, None) for row in rows])
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "rule", "verdict", "tag"], lit(1))
    )
    result_df = filter_urls(pages_df, build_rule_table(spark, URL_RULES)).drop(
        "alias_class"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_url_filter(*row) for row in rows
    )


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(
    spark, either_plan
):
    meta_refresh = "<META HTTP-EQUIV=Refresh CONTENT='0; URL=//hop.net/x?utm_source=a'>"
    cases = [
        ("http://a.net/1", make_canonical_html("https://shop.com/de/1#top"), "block"),
        ("http://b.net/dir/2", make_canonical_html("http://a.net/1"), "block"),
        ("http://b.net/dir/sub/3", make_canonical_html("../2"), "block"),
        ("http://c.net/4", meta_refresh, "block"),
        (
            "http://d.net/5",
            f"<!-- {make_canonical_html('http://a.net/1')} -->",
            "allow",
        ),
        ("http://shop.com/fr/6", make_canonical_html("http://shop.com/de/6"), "allow"),
        ("http://shop.com/de/6", "", "block"),
        ("http://e.net/7", make_canonical_html("http://shop.com/de/6"), "allow"),
        ("http://f.net/8", make_canonical_html("/9"), "allow"),
        ("http://f.net/9", make_canonical_html("8"), "allow"),
        (None, make_canonical_html("http://a.net/1"), "allow"),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    redirects_df = make_df(
        spark,
        LINKS_SCHEMA,
        [("http://hop.net/x", "http://example.org/es/"), (None, "x")],
    )
    result_df = filter_urls(
        pages_df, build_rule_table(spark, URL_RULES), redirects_df
    ).orderBy("page_id")
    assert [row.verdict for row in result_df.collect()] == [
        verdict for *_, verdict in cases
    ]


def test_extracts_links_from_html_syntax_variants(spark):
    html = (
        "<script>x = '<link rel=canonical href=/no>'</script><link href=/css rel=stylesheet>"
        "<LINK href='?p=1&amp;q=2' REL='Canonical'><meta http-equiv='refresh' content='30'>"
        '<meta content="1;./a/../b/." http-equiv="refresh">'
    )
    links_df = extract_declared_links(
        make_df(spark, PAGES_SCHEMA, [(1, "https://A.net/d/e?z", html)])
    )
    targets = to_sorted_tuples(links_df.select(normalize_url(col("target"))))
    assert targets == [("a.net/d/b/",), ("a.net/d/e?p=1&q=2",)]


def test_allow_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [("block", "A.net", None), ("allow", "a.net", ""), ("maybe", "a.net", "/x")]
    rules += [("block", None, "/"), (None, "a.net", "/x")]
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "http://a.net/x", "")])
    (row,) = filter_urls(pages_df, build_rule_table(spark, rules)).collect()
    assert (row.rule, row.verdict) == ("a.net", "allow")


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        filter_urls(
            make_df(spark, PAGES_SCHEMA, []), build_rule_table(spark, [])
        ).collect()
        == []
    )
