"""Tests for trends, ranks and profiles on a small synthetic corpus against hand-computed values.

In the first crawl, A links to B and B links to itself, so from the first iteration on A has rank
0.15 and B has 1.85. In the second, A and C link to each other and both keep rank 1. The third crawl
is empty, and the last contains only B, with no links.
"""

import pytest

from crawlgauge.operators.emotions import EMOTIONS
from crawlgauge.plans.emotions.labelling import emotion_trend
from crawlgauge.plans.index.counts import topic_page_turnover
from crawlgauge.plans.keywords.importance import (
    cloud_weights,
    export_top_keywords,
    keyword_trends,
)
from crawlgauge.plans.links.ranking import (
    host_pagerank,
    pagerank_converged,
    topic_biased_pagerank,
)
from crawlgauge.plans.scores.profiles import host_scorecard, page_profile
from crawlgauge.plans.scores.pt import pt_score_observed_bounds
from crawlgauge.plans.text.frequency import relevance_trend
from tests.compare import assert_rows_equal, read_report
from tests.corpus import EMPTY, FIRST, LAST, SECOND, Corpus, news_url

A = news_url("a", "one.uk")
LOST = news_url("lost", "one.uk")
B = news_url("b", "two.uk")
C = news_url("c", "two.uk")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus = Corpus()
    corpus.page(A, "MASKS covid covid grief", [B, "https://out.org/"], copies=2)
    corpus.page(B, "SCHOOLS covid are glad", [B])
    corpus.capture(LOST)
    corpus.page(A, "MASKS covid", [C], SECOND)
    corpus.page(C, "VACCINE rage", [A], SECOND)
    corpus.page(B, "SCHOOLS covid covid covid glad", [], LAST)
    return corpus.write(tmp_path_factory.mktemp("tables"))


def test_topic_page_turnover(spark, data_dir):
    expected = [(FIRST, 3, 3, 0, 0, 0), (SECOND, 2, 1, 1, 0, 2), (EMPTY, 0, 0, 0, 0, 2)]
    assert_rows_equal(
        topic_page_turnover(spark, data_dir), [*expected, (LAST, 1, 0, 0, 1, 0)]
    )


def test_relevance_trend(spark, data_dir):
    expected = [
        (FIRST, 3, 3, 1.25 / 3, 0.5, 0.5, None),
        (SECOND, 2, 1, 0.25, 0.25, 0.5, -1 / 6),
        (EMPTY, 0, 0, None, None, None, None),
        (LAST, 1, 1, 0.6, 0.6, 0.6, 0.35),
    ]
    assert_rows_equal(relevance_trend(spark, data_dir), expected)


def test_keyword_trends(spark, data_dir):
    # A's two rows each join to both of its frequency rows: masks has weight 4 * 0.5, schools 0.25.
    expected = [
        (SECOND, "masks", FIRST, 1.0, 8 / 9, 1 / 9, "kept"),
        (SECOND, "schools", FIRST, 0.0, 1 / 9, -1 / 9, "gone"),
        (SECOND, "vaccine", FIRST, 0.0, 0.0, 0.0, "new"),
        (LAST, "masks", SECOND, 0.0, 1.0, -1.0, "gone"),
        (LAST, "schools", SECOND, 1.0, 0.0, 1.0, "new"),
        (LAST, "vaccine", SECOND, 0.0, 0.0, 0.0, "gone"),
    ]
    assert_rows_equal(keyword_trends(spark, data_dir), expected)


def test_unweighted_clouds_and_exports_count_rows(spark, data_dir):
    options = {"weighted": False, "crawls": [FIRST, SECOND]}
    expected = [(FIRST, "masks", 2.0, 1.0), (FIRST, "schools", 1.0, 0.5)]
    expected += [(SECOND, "masks", 1.0, 1.0), (SECOND, "vaccine", 1.0, 1.0)]
    assert_rows_equal(cloud_weights(spark, data_dir, **options), expected)
    exported_df = export_top_keywords(spark, data_dir, k=1, **options).drop("format")
    assert_rows_equal(
        exported_df, [(FIRST, "masks", 2.0, A), (SECOND, "masks", 1.0, A)] * 2
    )


def test_emotion_trend(spark, data_dir):
    defaults = {FIRST: (0, 0.0, None), EMPTY: (0, None, None)}
    defaults |= {SECOND: (0, 0.0, 0.0), LAST: (0, 0.0, 0.0)}
    stats = {
        (crawl, emotion): defaults[crawl] for crawl in defaults for emotion in EMOTIONS
    } | {
        (FIRST, "sadness"): (2, 2 / 3, None),
        (FIRST, "joy"): (1, 1 / 3, None),
        (SECOND, "sadness"): (0, 0.0, -2 / 3),
        (SECOND, "joy"): (0, 0.0, -1 / 3),
        (SECOND, "anger"): (1, 1.0, 1.0),
        (LAST, "anger"): (0, 0.0, -1.0),
        (LAST, "joy"): (1, 1.0, 1.0),
    }
    assert_rows_equal(
        emotion_trend(spark, data_dir), [key + value for key, value in stats.items()]
    )


def test_host_pagerank(spark, data_dir):
    # one.uk has two links to two.uk and one to out.org, and two.uk has one link back.
    one = two = out = 1.0
    for _ in range(10):
        one, two, out = (
            0.15 + 0.85 * two,
            0.15 + 0.85 * one * 2 / 3,
            0.15 + 0.85 * one / 3,
        )
    mean = (one + two + out) / 3
    expected = [
        ("one.uk", one / mean, 1),
        ("two.uk", two / mean, 1),
        ("out.org", out / mean, 1),
    ]
    assert_rows_equal(host_pagerank(spark, data_dir), expected)


def test_topic_biased_pagerank(spark, data_dir):
    # A's rank oscillates from 2 towards 2 / 1.85; each iteration scales the error by 0.85.
    rank_a = 2 / 1.85 + (2 - 2 / 1.85) * 0.85**10
    expected = [
        (FIRST, A, 4 / 3, 0.2),
        (FIRST, B, 2 / 3, 1.8),
        (SECOND, A, 2.0, rank_a),
        (SECOND, C, 0.0, 2 - rank_a),
        (LAST, B, 1.0, 1.0),
    ]
    assert_rows_equal(topic_biased_pagerank(spark, data_dir), expected)


def test_pt_score_observed_bounds(spark, data_dir):
    expected = [
        (FIRST, A, 0.0, 1.0, 1.0),
        (FIRST, B, 1.0, 0.0, 1.0),
        (SECOND, A, 0.0, 1.0, 1.0),
        (SECOND, C, 0.0, 0.0, 0.0),
        (LAST, B, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(pt_score_observed_bounds(spark, data_dir), expected)


def test_page_profile(spark, data_dir):
    expected = [
        (FIRST, A, 1, 0.5, 0.15, 0.5 - 0.85 / 9, "masks", "sadness"),
        (FIRST, B, 1, 0.25, 1.85, 0.25 + 0.85 / 9, "schools", "joy"),
        (FIRST, LOST, 1, None, None, None, None, None),
        (SECOND, A, 1, 0.5, 1.0, 0.5, "masks", None),
        (SECOND, C, 1, 0.0, 1.0, 0.0, "vaccine", "anger"),
        (LAST, B, 1, 0.6, 1.0, 0.6, "schools", "joy"),
    ]
    assert_rows_equal(page_profile(spark, data_dir), expected)


def test_host_scorecard(spark, data_dir):
    expected = [
        ("one.uk", 3, 2, 0.5, 0.575, 0.5, 1.0),
        ("two.uk", 3, 3, 0.85 / 3, 3.85 / 3, 0.6, 1 / 3),
    ]
    assert_rows_equal(host_scorecard(spark, data_dir), expected)


def test_pagerank_converged_includes_ranks_after_ten_iterations(spark, tmp_path):
    corpus = Corpus()
    for url, target in ((A, B), (B, A), (C, A)):
        corpus.page(url, "", [target])
    ranks = pagerank_converged(
        spark, corpus.write(tmp_path), output_dir=str(tmp_path)
    ).collect()
    # After one iteration C is fixed at 0.15 and A is 1.85. A then converges to 0.405 / 0.2775.
    converged_rank_a = 0.405 / 0.2775
    rank_a_10 = converged_rank_a + (1.85 - converged_rank_a) * (-0.85) ** 9
    expected = {A: converged_rank_a, B: 2.85 - converged_rank_a, C: 0.15}
    assert {row.id: row.pagerank for row in ranks} == pytest.approx(expected, rel=1e-3)
    ranks_10 = [(row.id, row.pagerank_10) for row in ranks]
    assert_rows_equal(ranks_10, [(A, rank_a_10), (B, 2.85 - rank_a_10), (C, 0.15)])
    (report,) = read_report(tmp_path, "pagerank_convergence")
    assert report["iterations"] > 10 and 0 <= report["last_change"] < 1e-4
