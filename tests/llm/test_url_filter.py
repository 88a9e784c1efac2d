"""All URLs in these tests are synthetic."""

import re
from itertools import product

import pytest

from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tallyhouse.plans.scratch import pin
from tallyhouse.sources.literals import from_rows
from tests.comparing import get_physical_plan
from tests.llm.corpus import with_conflicting_columns

TOPICS = {
    "casino": True,
    "pills": True,
    "poker": True,
    "garden": False,
    "news": False,
    "school": False,
    "maps": False,
}
LABELLED_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(spark, *templates):
    rows = [
        (template.format(topic), blocked)
        for template, (topic, blocked) in product(templates, TOPICS.items())
    ]
    return from_rows(spark, rows, LABELLED_SCHEMA)


def make_urls(spark, urls):
    return from_rows(spark, zip(urls), "url string")


@pytest.fixture(scope="module")
def model(spark):
    templates = (
        "https://{}.example/",
        "http://www.top-{}.test/a/1",
        "https://site.example/{}/",
        "https://x.test/my-{}",
    )
    return train_url_model(
        make_labelled_urls(spark, *templates).union(
            from_rows(spark, [(None, False), ("a://b", None)], LABELLED_SCHEMA)
        )
    )


def test_classifies_unseen_urls_by_ngrams_without_python_udf_or_shuffle(spark, model):
    unseen_df = make_labelled_urls(
        spark,
        "https://{}24.example/en/7",
        "https://blog.example/best-{}.html",
        "http://m.THE{}.test",
    )
    classified_df = classify_urls(pin(unseen_df), model)
    assert all(
        (row.verdict == BLOCK) == row.blocked and row.rule is None
        for row in classified_df.collect()
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(classified_df))


def test_parses_host_and_path_from_edge_case_urls(spark, model):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "example.org/no-scheme": ("", ""),
        "://": ("", ""),
        "HTTP://User@ÄB.Example.ORG:80/Path?q=/x#y": (
            "user@Äb.example.org:80",
            "/Path",
        ),
        "a://host?x=b://c/d": ("host", ""),
        "a://host#/b": ("host", ""),
        "a://ho\nst/b\nc://d": ("ho\nst", "/b\nc://d"),
        "a://host/" + "é" * 100_000: ("host", "/" + "é" * 100_000),
    }
    pages = with_conflicting_columns(
        make_urls(spark, [*expected, ""]), "host path risk rule verdict features"
    )
    classified = classify_urls(pages, model).collect()
    assert {row.url: (row.host, row.path) for row in classified} == expected and len(
        classified
    ) == len(expected) + 1
    assert (
        all(0 <= row.risk <= 1 and row.features == "extra" for row in classified)
        and classified[0].verdict == ALLOW
    )


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "a.org", "/en/1"),
        UrlRule(ALLOW, "b.a.org", "/en"),
    ]
    rules += [UrlRule(ALLOW, "tie.test"), UrlRule(BLOCK, "tie.test")]
    expected = {
        "http://casino.org/": ("org/", ALLOW),
        "http://org/": ("org/", ALLOW),
        "http://www.A.org/en/12": ("a.org/en/1", BLOCK),
        "http://a.org/EN/12": ("org/", ALLOW),
        "http://nota.org/en/1": ("org/", ALLOW),
        "http://b.a.org/en/1": ("b.a.org/en", ALLOW),
        "http://tie.test/": ("tie.test/", BLOCK),
        "http://casino.org": (None, BLOCK),
    }
    classified = classify_urls(make_urls(spark, expected), model, rules).collect()
    assert {row.url: (row.rule, row.verdict) for row in classified} == expected
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "org")


def test_empty_tables(spark, model):
    assert classify_urls(make_urls(spark, []), model).collect() == []
    assert (
        classify_urls(
            make_urls(spark, ["http://casino.test/"]),
            train_url_model(make_labelled_urls(spark)),
        )
        .first()
        .verdict
        == ALLOW
    )
