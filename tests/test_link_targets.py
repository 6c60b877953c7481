"""Test status classification of synthetic link targets against hand-computed values."""

import pytest

from crawlgauge.operators import skew
from crawlgauge.plans.links import targets
from crawlgauge.plans.links.targets import STATUSES, link_target_coverage
from tests.compare import assert_rows_equal
from tests.corpus import FIRST, LAST, SECOND, Corpus, news_url


def test_each_target_gets_first_matching_status(spark, tmp_path):
    corpus = Corpus()
    a, b, index_only_url, moved_url, later_url = map(
        news_url, ("a", "b", "bare", "moved", "later")
    )
    off_topic_url = "https://www.example.uk/sport"
    corpus.page(
        a,
        "",
        [a, b, b, index_only_url, off_topic_url, moved_url, later_url, f"{b}#top"],
        copies=2,
    )
    corpus.page(b, "", [off_topic_url, "https://out.org/", b])
    corpus.capture(index_only_url, copies=3)
    corpus.capture(index_only_url, subset="crawldiagnostics")
    corpus.capture(off_topic_url, url_host_tld=None)
    corpus.capture(moved_url, subset="crawldiagnostics")
    corpus.capture(moved_url, SECOND)
    corpus.page(later_url, "", [a], LAST)
    data_dir = corpus.write(tmp_path)
    expected_first = [
        (FIRST, "kept", 3, 2, 0.3),
        (FIRST, "topic", 1, 1, 0.1),
        (FIRST, "unselected", 3, 2, 0.3),
        (FIRST, "other_crawl", 1, 1, 0.1),
        (FIRST, "unindexed", 2, 2, 0.2),
    ]
    expected_last = [
        (LAST, status, n, n, float(n)) for status, n in zip(STATUSES, (0, 0, 0, 1, 0))
    ]
    assert_rows_equal(
        link_target_coverage(spark, data_dir), expected_first + expected_last
    )
    assert_rows_equal(
        link_target_coverage(spark, data_dir, crawls=[FIRST]), expected_first
    )


def test_targets_are_prefiltered_before_index_join(spark, tmp_path, monkeypatch):
    corpus = Corpus()
    page_url = news_url("a")
    off_topic_url = "https://www.example.uk/sport"
    lookup_inputs = []
    corpus.page(
        page_url,
        "",
        [page_url, off_topic_url, *(f"https://out.org/{n}" for n in range(50))],
    )
    corpus.capture(off_topic_url)

    def spy_on_lookup(df, *args):
        lookup_inputs.append(df)
        return skew.lookup(df, *args)

    monkeypatch.setattr(targets, "lookup", spy_on_lookup)
    coverage_df = link_target_coverage(spark, corpus.write(tmp_path))
    assert_rows_equal(
        coverage_df.select("status", "n_links"), zip(STATUSES, (1, 0, 1, 0, 50))
    )
    assert_rows_equal(lookup_inputs[0].select("url"), [(off_topic_url,)])


@pytest.mark.parametrize("filter_words", [1, skew.FILTER_WORDS])
def test_saturated_filters_and_null_index_keys_do_not_affect_status(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr(skew, "FILTER_WORDS", filter_words)
    corpus, page_url = Corpus(), news_url("a")
    indexed_urls, unindexed_urls = (
        [f"https://{host}/{n}" for n in range(100)] for host in ("in.uk", "x.org")
    )
    corpus.page(
        page_url,
        "",
        [*indexed_urls, *unindexed_urls, "https://in.uk/no-crawl", None],
        copies=2,
    )
    for url in indexed_urls:
        corpus.capture(url, copies=2)
    corpus.capture("https://in.uk/no-crawl")["crawl"] = None
    corpus.capture(unindexed_urls[0])["url"] = None
    expected = [
        (FIRST, status, n, n, n / 201)
        for status, n in zip(STATUSES, (0, 0, 100, 1, 100))
    ]
    assert_rows_equal(link_target_coverage(spark, corpus.write(tmp_path)), expected)
