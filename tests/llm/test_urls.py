"""Tests for URL filtering rules. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import length

from orderloom.llm import urls
from orderloom.llm.settings import URL_RULES
from orderloom.operators.combine import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def run_judge_urls(spark, pages, rules=URL_RULES, **options):
    pages = with_conflicting_columns(
        create_literal_df(spark, pages, "page_id long, url string")
    )
    rules = create_literal_df(spark, rules, "host string, path string, verdict string")
    return urls.apply_url_rules(pages, rules, **options)


def test_parses_urls_and_applies_expected_rules(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/fr/" * 20_000
    cases = {
        "http://Example.COM/en/a?b": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://É.net/es/\n#http://b.com/": ("É.net", "/es/\n", "net/es/", "block"),
        "://net/fr": ("net", "/fr", None, "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    expected = [(page_id, *result) for page_id, result in enumerate(cases.values())]
    assert_rows_equal(run_judge_urls(spark, enumerate(cases)), expected)


@pytest.mark.parametrize("all_collide", [False, True])
def test_random_rules_match_brute_force(spark, configure, monkeypatch, all_collide):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if all_collide:
        monkeypatch.setattr(urls, "_short_hash", length)
    rng = random.Random(0)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("ab/", k=5)))[: rng.randint(0, 5)]

    rules = [(*make_host_and_path(), rng.choice(urls.VERDICTS)) for _ in range(80)]
    url_parts = [make_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = enumerate(f"https://{host}{path}" for host, path in url_parts)
    assert_rows_equal(run_judge_urls(spark, pages, rules, default="block"), expected)


def test_edge_case_pages_and_rules(spark):
    pages = [(1, "http://a/"), (1, "http://a/"), (None, "http://b/")]
    rules = [("A", None, "block"), (None, "/", "block"), ("b", "/", None)]
    allowed_row = (None, "b", "/", None, "allow")
    assert_rows_equal(
        run_judge_urls(spark, pages, rules),
        [(1, "a", "/", "a", "block")] * 2 + [allowed_row],
    )
    assert_rows_equal(run_judge_urls(spark, pages[2:], []), [allowed_row])
    assert_rows_equal(run_judge_urls(spark, []), [])
    with pytest.raises(ValueError, match="maybe"):
        run_judge_urls(spark, pages, [("a", "/", "maybe")])
