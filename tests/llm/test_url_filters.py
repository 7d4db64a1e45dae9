"""URL classification by hash-prefix join matches a brute-force check of every rule."""

import random
import re

import pytest

from tagmill.llm import queries
from tagmill.llm.corpus import PAGES
from tagmill.llm.url_filters import classify_urls
from tests.builders import create_df, read_rows
from tests.compare import assert_same_rows
from tests.llm.samples import with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/a",
    "http://www.example.com/EN/a",
    "http://awww.example.com/en/",
    "http://example.com/en",
    "http://example.com:8080/en/",
    "http://example.com?to=http://a.net/es/",
    "http://É.example.net/es/#part/fr/",
    "http://example..net/fr/\nline",
    "http://example.net./fr/",
    "http:///en/",
    "http://" + "a." * 5000 + "example.com/en/" + "b/" * 50_000,
]


def brute_force_match_url(url: str | None, rules) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def run_url_filter(spark, pages, rules, **kwargs):
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", pages)
    )
    rules = create_df(spark, "verdict string, host string, path string", rules)
    return classify_urls(pages, rules, **kwargs).drop("url")


def test_handles_edge_case_urls_and_duplicate_rows(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        *[(1, "http://a.net/es/")] * 2,
        (None, "http://a.com/"),
    ]
    expected = [(i, *brute_force_match_url(url, queries.URL_RULES)) for i, url in pages]
    assert_same_rows(run_url_filter(spark, pages, queries.URL_RULES), expected)


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_handles_rule_ties_and_hash_prefix_collisions(spark, as_if_huge, prefix_bytes):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        labels = [*rng.choices(["a", "b", "ab"], k=rng.randrange(4)), "test"]
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    pages = [(i, "https://" + "".join(generate_host_and_path())) for i in range(1500)]
    expected = [(i, *brute_force_match_url(url, rules)) for i, url in pages]
    assert_same_rows(
        run_url_filter(spark, pages, rules, prefix_bytes=prefix_bytes), expected
    )


def test_handles_rules_with_null_fields(spark):
    rules = [("block", "A.test", None), (None, "b.test", "/"), ("block", None, "/")]
    result = run_url_filter(spark, [(1, "http://a.test"), (2, "http://b.test/")], rules)
    expected = [(1, "a.test", "", "a.test", "block"), (2, "b.test", "/", None, "allow")]
    assert_same_rows(result, expected)


def test_handles_empty_inputs(spark):
    assert run_url_filter(spark, [], queries.URL_RULES).collect() == []
    result = run_url_filter(spark, [(1, "http://a.test/")], [], default="block")
    assert_same_rows(result, [(1, "a.test", "/", None, "block")])


def test_sample_pages_match_brute_force(spark, data_dir):
    pages = read_rows(data_dir, PAGES)
    expected = [
        (page["page_id"], *brute_force_match_url(page["url"], queries.URL_RULES))
        for page in pages
    ]
    assert_same_rows(queries.url_verdicts(spark, data_dir), expected)
