"""All URLs in this module are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from marketlens import session
from marketlens.llm import queries
from marketlens.llm.urls import classify_urls, is_likely_spam
from tests.llm.corpus import (
    NO_AQE_OR_BROADCAST_SETTINGS,
    make_documents,
    largest_task_share,
    with_conflicting_columns,
)
from tests.support import settings, collect_sorted_tuples


def run_url_filter(spark, rows, *args):
    rows = [(page_id, *row) for page_id, row in enumerate(rows)]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, spam boolean"
    ).coalesce(2)
    return classify_urls(with_conflicting_columns(pages_df), F.col("spam"), *args)


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/a" * 20_000
    expected = {
        None: ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://shop.net": ("shop.net", "", None, "allow"),
        "http://planet/x": ("planet", "/x", None, "allow"),
        "://Ä.EXAMPLE.net/en/A?to=ftp://b/": (
            "Ä.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/#a/b": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.com/de/\n1": (
            "example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "http://example.com?/de/": ("example.com", "", None, "allow"),
        f"http://org/fr{long_path}": ("org", f"/fr{long_path}", "org/fr/", "allow"),
    }
    verdicts_df = run_url_filter(
        spark, [(url, None) for url in expected] * 2, queries.URL_RULES
    )
    assert [row[1:5] for row in collect_sorted_tuples(verdicts_df)] == [
        *expected.values()
    ] * 2


def test_templates_are_learned_per_host(spark):
    def make_labelled_urls(pattern, labels):
        return [
            (pattern.format(n, chr(97 + n % 26)), is_spam)
            for n, is_spam in enumerate(labels)
        ]

    rows = [
        *make_labelled_urls("http://a.test/news/{}.html", [False] * 19 + [True]),
        *make_labelled_urls("http://a.test/blog/{}.html", [False] * 18 + [True] * 2),
        *make_labelled_urls(
            "http://a.test/tag/topic-{1}/feed", [True] * 10 + [None] * 10
        ),
        *make_labelled_urls("http://a.test/unseen/{}", [None] * 6),
        *make_labelled_urls("http://b.test/tag/topic-{1}/feed", [False] * 10),
        *make_labelled_urls("http://c.test/only/one/label/so/far", [True]),
    ]
    verdicts_df = run_url_filter(spark, rows)
    assert collect_sorted_tuples(
        verdicts_df.groupBy("host", "template", "verdict").count()
    ) == [
        ("a.test", "/*/*.html", "allow", 40),
        ("a.test", "/tag/*/feed", "block", 20),
        ("a.test", "/unseen/*", "allow", 6),
        ("b.test", "/tag/*/feed", "allow", 10),
        ("c.test", "/*/*/*/*/*", "allow", 1),
    ]
    purity = verdicts_df.filter("verdict = 'block'").first().purity
    assert purity == pytest.approx((10 + 4 * 15 / 63) / (10 + 4))


@pytest.mark.parametrize("depth", [6, 2_000])
def test_distinguishes_branches_after_long_common_prefix(spark, depth):
    prefix = "/a" * depth
    rows = [(f"http://a.test{prefix}/ads/{n}", True) for n in range(100)]
    rows += [(f"http://a.test{prefix}/news/{n}", False) for n in range(100)]
    rows.append(("http://a.test/a/a/a", False))
    assert collect_sorted_tuples(
        run_url_filter(spark, rows).groupBy("template", "verdict").count()
    ) == [
        ("/a/a/a", "allow", 1),
        (f"{prefix}/ads/*", "block", 100),
        (f"{prefix}/news/*", "allow", 100),
    ]


def test_learns_templates_when_paths_branch_at_every_level(spark):
    expected = {"/on" * depth + "/ads/*": ("block", 20) for depth in range(8)}
    expected["/on" * 8 + "/*"] = ("allow", 400)
    rows = [
        (f"http://a.test{template[:-1]}{n}", verdict == "block")
        for template, (verdict, url_count) in expected.items()
        for n in range(url_count)
    ]
    counts_df = run_url_filter(spark, rows).groupBy("template", "verdict").count()
    assert {row[0]: row[1:] for row in collect_sorted_tuples(counts_df)} == expected


@pytest.mark.parametrize("mixed_hosts, verdict", [(0, "block"), (10, "allow")])
def test_small_hosts_are_blocked_if_validated_by_held_out_labels(
    spark, mixed_hosts, verdict
):
    labels = {"good": [False] * 100, "small": [True] * 3}
    labels |= {f"mixed{n}": [True, True, False] for n in range(mixed_hosts)}
    rows = [
        (f"http://{host}.test/", is_spam) for host in labels for is_spam in labels[host]
    ]
    verdicts = dict(
        collect_sorted_tuples(
            run_url_filter(spark, rows).select("host", "verdict").distinct()
        )
    )
    assert verdicts.pop("small.test") == verdict and set(verdicts.values()) == {"allow"}


def test_hot_path_prefix_is_spread_across_partitions(spark, monkeypatch):
    level_dfs = []

    def materialize_and_capture(df):
        level_dfs.append(session.materialize(df))
        return level_dfs[-1]

    monkeypatch.setattr("marketlens.llm.urls.materialize", materialize_and_capture)
    url_expr = (
        "'http://a.test/wiki/' || translate(id, '0123456789', 'ghijklmnop') AS url"
    )
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        classify_urls(
            spark.range(5_000).selectExpr("id AS page_id", url_expr), F.lit(False)
        )
        assert len(level_dfs) == 3 and max(map(largest_task_share, level_dfs)) < 0.5


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).collect() == []


def test_heuristic_spam_labels_use_only_visible_text(spark):
    pages = [
        None,
        "",
        '<a href="/casino#!">Fish &amp; alphabets</a>',
        "Best CASINO",
        "win$$$ now!",
    ]
    labels_df = make_documents(spark, enumerate(pages)).select(
        "doc_id", is_likely_spam("text")
    )
    assert [label for _, label in collect_sorted_tuples(labels_df)] == [
        None,
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("size", ["sample", "large"])
def test_url_report_blocks_spam_hosts_without_matching_rule(
    spark, request, size, plan_of
):
    crawl = request.getfixturevalue(size)
    verdicts_df = queries.url_verdicts(spark, crawl.folder)
    assert "Python" not in plan_of(verdicts_df)
    assert verdicts_df.count() == crawl.read("pages").num_rows
    is_spam = F.col("host").rlike("casino|bets|pills")
    unmatched_df = (
        verdicts_df.filter("rule IS NULL").select(is_spam, "verdict").distinct()
    )
    assert collect_sorted_tuples(unmatched_df) == [(False, "allow"), (True, "block")]
