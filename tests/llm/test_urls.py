"""All hosts and labels in this module are synthetic test data."""

import re

import pytest

from creditloom.llm import queries
from creditloom.llm.path_templates import TreeSettings
from creditloom.llm.urls import classify_urls
from tests.compare import assert_same_rows, to_rows
from tests.llm.samples import stored, table

pytestmark = pytest.mark.usefixtures("only_built_ins")

SLUGS = "apple birch cedar daisy elder fern gorse hazel iris juniper".split()


def expected_verdict_row(page_id, url, rules=queries.URL_RULES):
    without_scheme = url.partition("://")[2] if url else ""
    host, path = re.match("([^/?#]*)([^?#]*)", without_scheme).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def run_url_filter(spark, pages, rules=(), examples=(), **settings):
    return classify_urls(
        table(spark, "page_id bigint, url string", pages, clashing=True),
        table(spark, "host string, path string, verdict string", rules),
        table(spark, "url string, is_bad boolean", examples, clashing=True),
        TreeSettings(**settings),
    )


def test_longest_matching_rule_applies_to_edge_case_urls(spark, without_auto_broadcast):
    urls = [
        *(
            None,
            "",
            "example.com/en/1",
            "://",
            "http://com",
            "http://com/",
            "http://notexample.com/en/1",
        ),
        *(
            "HTTP://WWW.Example.COM/en/1",
            "http://a.www.example.com/en/?x",
            "http://example.com/EN/1",
        ),
        *(
            "http://example.com/en",
            "http://example.com?/en/",
            "http://example.com:80/en/",
            "http://É.a.net/fr/#x",
        ),
        *(
            "x?y=http://a.net/es/1://b",
            "http://a.net/fr/\nx",
            "http://" + "a." * 20_000 + "net/es/" + "b/" * 20_000,
        ),
    ]
    pages = [
        *enumerate(urls),
        *[(None, "https://m.example.com/en/2")] * 2,
        (1, "http://x.org/"),
    ]
    result_df = run_url_filter(
        spark,
        pages,
        [*queries.URL_RULES * 2, (None, "/", "block"), ("org", None, "block")],
        max_depth=1,
    )
    assert_same_rows(
        result_df.drop("template", "purity"),
        [expected_verdict_row(*page) for page in pages],
    )


def test_handles_many_rules_for_one_domain(spark, without_auto_broadcast):
    rules = [
        ("org", "", "block"),
        *(
            ("a.org", f"/u/{n}", "block" if n % 3 else "allow")
            for n in range(5, 50_000, 2)
        ),
    ]
    urls = [
        *(f"http://m.a.org/u/{n}/x" for n in range(0, 90_000, 997)),
        *["http://a.org/u/151"] * 50,
        "http://b.org",
    ]
    result_df = run_url_filter(spark, enumerate(urls), rules, max_depth=1)
    assert_same_rows(
        result_df.drop("template", "purity"),
        [expected_verdict_row(*page, rules) for page in enumerate(urls)],
    )


def test_path_templates_generalise_merge_and_block_urls(spark):
    examples = [
        *(
            (f"http://a.org/{section}/{n}", True)
            for section in ("ads", "promo")
            for n in range(3)
        ),
        *((f"http://a.org/news/{n}", n == 0) for n in range(12)),
        *((f"http://a.org/tag/{slug}/feed", True) for slug in SLUGS),
        *(
            (f"http://a.org/once/{n}", label)
            for n, label in enumerate([True, None, None])
        ),
        *((f"http://b.org/spam/{n}", True) for n in range(60)),
        *((f"http://b.org/forum/{n}", n < 12) for n in range(20)),
        (None, True),
    ]
    expected = {
        "http://a.org/ads/777": ("block", "/{mostly-bad}/{n}", 7 / 8),
        "http://a.org/promo/9?x=1": ("allow", "/{mostly-bad}/{n}", 7 / 8),
        "http://a.org/news/777": ("allow", "/news/{n}", 2 / 14),
        "http://a.org/tag/unseen/feed": ("block", "/{mostly-bad}/*/feed", 11 / 12),
        "http://a.org/once/5": ("allow", "/once/{n}", 2 / 3),
        "http://a.org/about": ("block", "/about", 0.5),
        "http://b.org/spam/777": ("block", "/spam/{n}", 61 / 62),
        "http://b.org/forum/777": ("allow", "/forum/{n}", 13 / 22),
        "http://c.org/ads/0123abcd-4567-89ef/x/y/z": ("allow", "/ads/{id}/x/**", 0.5),
    }
    rules = [
        ("A.org", "/promo/9", "allow"),
        ("a.org", "/about", "allow"),
        ("a.org", "/about", "block"),
    ]
    result_df = run_url_filter(spark, enumerate(expected), rules, examples, max_depth=3)
    rows = to_rows(result_df.orderBy("page_id").select("verdict", "template", "purity"))
    assert_same_rows(rows, list(expected.values()), ordered=True)


def test_handles_empty_input(spark):
    assert run_url_filter(spark, []).isEmpty()


def test_query_applies_rules_and_purity_threshold(spark, sample_dir):
    rows = to_rows(queries.url_verdicts(spark, sample_dir))
    assert all(
        verdict == ("block" if purity > 0.8 else "allow")
        for *_, rule, verdict, _, purity in rows
        if not rule
    )
    rule_verdicts = [(*row[:4], row[4] if row[3] else "allow") for row in rows]
    assert_same_rows(
        rule_verdicts,
        [
            expected_verdict_row(page_id, url)
            for page_id, url, _ in stored(sample_dir, "pages")
        ],
    )
