"""Tests for URL filtering. All URLs and labels are synthetic."""

from __future__ import annotations

import re

import pytest

from meterlake.llm.queries import URL_RULES
from meterlake.llm.url_filter import Rule, classify_urls
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.samples import table

PAGE_SCHEMA = "page_id long, url string, is_bad boolean"
NAMES = [a + b for a in "ghijklmn" for b in "ghijk"]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/1?q=/x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/en/", "example.net:80", "/en/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("x://net/#://org/fr/", "net", "/", "net/", "block"),
        (
            "http://É.example.com/de/a\nb",
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = table(
        spark, [(n, case[0], None) for n, case in enumerate(cases)], PAGE_SCHEMA
    )

    result = classify_urls(
        pages, [*URL_RULES, Rule("allow", "tie.test"), Rule("block", "tie.test")]
    )

    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert_rows_equal(result.drop("template", "bad_share"), expected)
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(result).partition("\n\n")[0]
    )


def test_templates_propagate_labels_to_unlabelled_pages(spark, scattered):
    labelled = [(f"a.test/tag/{name}", True) for name in NAMES]
    labelled += [(f"a.test/news/{n}/story-{n}.html", n == 0) for n in range(40)]
    labelled += [
        (f"a.test/ads/{town}ton/{n}", True) for town in NAMES[:10] for n in range(3)
    ]
    labelled += [(f"b.test/tag/{name}", False) for name in NAMES]
    unlabelled = {
        "a.test/tag/new": ("/tag/*", "block"),
        "a.test/news/2031/story-7.html": ("/news/{n}/story-{n}.html", "allow"),
        "a.test/ads/ggton/99": ("/ads/{similar}/{n}", "block"),
        "a.test/tag/kept": ("/tag/*", "allow"),
        "a.test/about": ("/*", "allow"),
        "b.test/tag/new": ("/tag/*", "allow"),
    }
    rows = [(None, f"http://{url}", is_bad) for url, is_bad in labelled]
    rows += [(n, f"http://{url}", None) for n, url in enumerate(unlabelled)]

    result = classify_urls(
        table(spark, rows, PAGE_SCHEMA), [Rule("allow", "a.test", "/tag/kept")]
    )

    predictions = result.where("page_id IS NOT NULL").orderBy("page_id").collect()
    assert [(row.template, row.verdict) for row in predictions] == list(
        unlabelled.values()
    )
    host_bad_share = (71 + 10 * 72 / 152) / (110 + 10)
    assert predictions[0].bad_share == pytest.approx((40 + 10 * host_bad_share) / 50)
    assert predictions[2].bad_share == pytest.approx((30 + 10 * host_bad_share) / 40)
    assert predictions[4].bad_share == pytest.approx(host_bad_share)


def test_edge_case_rows_with_few_bad_labels_are_allowed(spark):
    deep_path = "/d" * 5000
    uuid = "123e4567-e89b-12d3-a456-426614174000"
    rows = [(1, f"http://a.test/{uuid}", True)] * 3 + [(None, None, True)]
    rows += [(2, f"http://a.test{deep_path}", False)]

    result = classify_urls(table(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "template", "verdict"
    )

    templates = [(1, "/{id}")] * 3 + [(None, ""), (2, "/*" * 5000)]
    assert_rows_equal(result, [(*page, "allow") for page in templates])


def test_long_host_and_deep_path_are_not_truncated(spark):
    host, path = "é😀" * 500_000, "/seg" * 200_000

    (page,) = classify_urls(
        table(spark, [(1, f"http://{host}{path}", None)], PAGE_SCHEMA)
    ).collect()

    assert (page.host, page.path, page.template) == (host, path, "/*" * 200_000)


def test_empty_input(spark):
    assert_rows_equal(classify_urls(table(spark, [], PAGE_SCHEMA), URL_RULES), [])
