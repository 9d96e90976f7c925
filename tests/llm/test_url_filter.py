"""Tests for URL filtering. All hostnames are fictional."""

import re

import pytest

from quotemill.llm import queries
from quotemill.llm.starter_urls import build_starter_urls
from quotemill.llm.url_filter import Rule, classify_urls, train_url_model
from tests.llm.corpus import read_table, table
from tests.support.builders import collect_column


def make_pages_df(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls))


def reference_split_url(url: str | None) -> tuple[str, str]:
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    return host.encode().lower().decode(), slash + path


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, corpus_dir):
    urls = {row["page_id"]: row["url"] for row in read_table(corpus_dir, "pages")}
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    rows = verdicts_df.collect()
    assert len(rows) == len(urls) and not re.search("Exchange|Python|Arrow", plan)
    for row in rows:
        host, path = reference_split_url(urls[row.page_id])
        matching_rules = (
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        )
        matching_rules = [rule for rule in matching_rules if path.startswith(rule.path)]
        rule = max(matching_rules, key=lambda rule: len(str(rule)), default=None)
        verdict = rule.verdict if rule else "block" if row.score > 0.5 else "allow"
        assert row[1:5] == (host, path, rule and str(rule), verdict)


def test_starter_model_generalizes_to_unseen_hosts(spark):
    blocked_urls = [
        "http://royalcasino24.biz/",
        "https://pills-discount.info/a",
        "http://xxx-tube.tv",
    ]
    allowed_urls = [
        "https://library.lakeside.edu/",
        "http://gardening.fr/roses",
        "https://qzvt.io/docs",
    ]
    model = train_url_model(build_starter_urls(spark))
    verdicts = collect_column(
        classify_urls(make_pages_df(spark, blocked_urls + allowed_urls), model),
        "verdict",
        "page_id",
    )
    assert verdicts == ["block"] * 3 + ["allow"] * 3


def test_model_learns_from_path_features(spark):
    sections = ["story", "checkout"]
    rows = [
        (f"http://site{i // 2}.org/{sections[i % 2]}/{i}", i % 2) for i in range(80)
    ]
    model = train_url_model(
        table(spark, "url string, label int", rows[:40]), 2**12, steps=5
    )
    classified_df = classify_urls(
        make_pages_df(spark, (url for url, _ in rows[40:])), model
    )
    assert (
        collect_column(classified_df, "verdict", "page_id") == ["allow", "block"] * 20
    )


def test_only_rules_block_without_labels_and_ties_resolve_to_block(spark):
    model = train_url_model(
        table(spark, "url string, label int", [("x://a", None)]), 16, steps=1
    )
    rules = [Rule("allow", "a.org"), Rule("block", "org", "/x/")]
    classified_df = classify_urls(
        make_pages_df(spark, ["x://a.org/x/", "x://a.org/y", "x://b", None]),
        model,
        rules,
    )
    assert collect_column(classified_df, "verdict", "page_id") == [
        "block",
        "allow",
        "allow",
        "allow",
    ]
    with pytest.raises(ValueError):
        Rule("maybe", "org")
