"""Tests for URL rules and the n-gram classifier. All URLs are synthetic."""

import pytest

from shelfcast.llm import queries
from shelfcast.llm.urls import UrlRule, apply_rules, filter_urls, fit_url_model
from shelfcast.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm import corpus

LABELLED_URLS_SCHEMA = "url string, verdict string"


def make_pages(spark, urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url string")


def generate_labelled_urls(seed):
    for word in corpus.generate_words(60, seed):
        yield f"https://{word}-casino.example.org/news/{word}", "block"
        yield f"https://{word}.example.org/cheap-pills/{word}", "block"
        yield f"https://{word}.example.org/news/{word}", "allow"
        yield f"https://{word}.example.org/history/casino-{word}", "allow"


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        create_small_dataframe(
            spark, generate_labelled_urls(seed=1), LABELLED_URLS_SCHEMA
        )
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "http://WWW.Example.com/en/A?x=/y#z",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?next=http://x.net/es/", "example.com", "", None),
        ("ftp://net/fr/\n1", "net", "/fr/\n1", "net/fr/"),
        ("http://É.com:80/", "É.com:80", "/", None),
        ("example.com/en/", "", "", None),
        (None, "", "", None),
    ]
    result = apply_rules(
        make_pages(spark, [row[0] for row in expected]), queries.URL_RULES
    )
    assert_same_rows(result.drop("verdict"), expected)


def test_first_rule_takes_precedence_on_length_tie(spark):
    rules = [UrlRule("block", "a.org"), UrlRule("allow", "org", "/ab")]
    assert (
        apply_rules(make_pages(spark, ["http://a.org/ab"]), rules).first().verdict
        == "block"
    )


def test_model_distinguishes_host_from_path_on_holdout_urls(spark, model):
    holdout = list(generate_labelled_urls(seed=2))
    result = filter_urls(make_pages(spark, [url for url, _ in holdout]), model)
    assert_same_rows(result.select("url", "verdict"), holdout)


def test_rule_overrides_model(spark, model):
    urls = make_pages(spark, ["https://wab-casino.example.org/news/wab"])
    row = filter_urls(urls, model, [UrlRule("allow", "org")]).first()
    assert row.verdict == "allow" and row.block_probability > 0.9


def test_filter_handles_edge_case_rows(spark, model):
    urls = [
        None,
        None,
        "",
        "://",
        "http://😀/",
        "http://a.org/" + "é/cheap-pills" * 10_000,
    ]
    result = filter_urls(
        corpus.add_conflicting_columns(make_pages(spark, urls), "host", "verdict"),
        model,
    )
    assert (
        result.filter(
            "verdict IN ('allow', 'block') AND block_probability <= 1"
        ).count()
        == 6
    )
    assert result.filter("host = 'a.org'").first().verdict == "block"
    corpus.assert_conflicting_columns_preserved(result)
    assert filter_urls(make_pages(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [
        ([], "allow"),
        ([("x://a", None)], "allow"),
        ([("x://a", "allow"), ("x://a", "block")], "block"),
    ],
)
def test_model_trained_without_both_classes_is_constant(spark, labelled, verdict):
    constant_model = fit_url_model(
        create_small_dataframe(spark, labelled, LABELLED_URLS_SCHEMA)
    )
    assert (
        filter_urls(make_pages(spark, ["http://b.org/"]), constant_model)
        .first()
        .verdict
        == verdict
    )


def test_query_matches_reference_sql_and_classifies_unmatched_urls(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir)
    corpus.assert_no_python_udfs(result)
    rule_verdicts = result.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) verdict"
    )
    corpus.assert_matches_reference_sql(rule_verdicts, medium_dir, "url_rules")
    assert {row.verdict for row in result.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
