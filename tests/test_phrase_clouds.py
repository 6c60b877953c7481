"""Tests for phrase clouds and exports on synthetic pages, weighted by count and by relevance."""

from collections import Counter

import pytest

from crawlgauge.plans import datasets
from crawlgauge.plans.keywords.extraction import page_key_phrases, page_keywords
from crawlgauge.plans.keywords.importance import (
    WEIGHTINGS,
    cloud_weights,
    phrase_clouds,
    stored_top_keywords,
)
from crawlgauge.sources.results import ResultStore
from tests.compare import assert_rows_equal
from tests.corpus import FIRST, LAST, SECOND, Corpus, news_url

A, B, C = map(news_url, "abc")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus = Corpus()
    corpus.page(A, "Face Masks, covid, 19", copies=2)
    corpus.page(B, "face masks")
    corpus.page(C, "covid rules")
    corpus.page(A, "school closures", crawl=SECOND)
    corpus.page(A, "covid, alone", crawl=LAST)
    return corpus.write(tmp_path_factory.mktemp("tables"))


def test_phrase_clouds_returns_and_exports_both_weightings(spark, data_dir, tmp_path):
    # The join fans out: each of A's two rows matches both of its frequency rows (0.25 each).
    expected = [
        ("count", FIRST, "face masks", 3.0, 1.0, A),
        ("count", FIRST, "covid rules", 1.0, 1 / 3, C),
        ("count", SECOND, "school closures", 1.0, 1.0, A),
        ("relevance", FIRST, "face masks", 1.0, 1.0, A),
        ("relevance", FIRST, "covid rules", 0.5, 0.5, C),
        ("relevance", SECOND, "school closures", 0.0, None, A),
    ]
    clouds_df = phrase_clouds(spark, data_dir, output_dir=str(tmp_path))
    assert_rows_equal(clouds_df, [row[:-1] for row in expected])

    store = ResultStore(spark, str(tmp_path))
    for weighting, weighted in WEIGHTINGS.items():
        exported = [(*row[1:4], row[-1]) for row in expected if row[0] == weighting]
        for dataset in (datasets.TOP_KEYWORDS_JSON, datasets.TOP_KEYWORDS_CSV):
            assert_rows_equal(
                store.read(datasets.get_dataset_for_weighting(dataset, weighted)),
                exported,
            )
        maps_df = store.read(
            datasets.get_dataset_for_weighting(datasets.WORD_CLOUD_MAPS, weighted)
        )
        assert_rows_equal(
            maps_df.selectExpr("crawl", "explode(weights)"), [e[:3] for e in exported]
        )

    stored_df = stored_top_keywords(
        spark, str(tmp_path), crawls=[FIRST], k=1, weighted=False
    )
    assert_rows_equal(
        stored_df, [(fmt, FIRST, "face masks", 3.0, A) for fmt in ("json", "csv")]
    )


def test_cloud_counts_top_key_phrase_per_page(spark, tmp_path):
    corpus = Corpus()
    words = "mask rule vaccine the Queue school".split()
    for page_id in range(30):
        text = " ".join(words[i * (i + page_id) % 7 % 6] for i in range(10 + page_id))
        corpus.page(news_url(str(page_id)), text)
    data_dir = corpus.write(tmp_path)
    top_phrases = (
        page_key_phrases(spark, data_dir, window=2).filter("position = 1").collect()
    )
    cloud = phrase_clouds(spark, data_dir).filter("weighting = 'count'").collect()
    counts = Counter(row.phrase.lower() for row in top_phrases)
    assert len(counts) > 1 and {row.keywords: row.importance for row in cloud} == counts


def test_single_word_phrase_cloud_matches_word_cloud(spark, odd_dir):
    clouds_df = phrase_clouds(spark, odd_dir, keyword_words=1, keyword_window=1)
    relevance_df = clouds_df.filter("weighting = 'relevance'").drop("weighting")
    assert_rows_equal(relevance_df, cloud_weights(spark, odd_dir))


def test_empty_input_returns_empty_cloud(spark, empty_dir):
    assert phrase_clouds(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(("limit", "second"), [(0.1, "queue"), (0.9, "masks")])
def test_max_similarity_filters_additional_keywords(spark, tmp_path, limit, second):
    corpus = Corpus()
    corpus.page(A, "MASK\nmasks\nqueue", copies=2)
    keywords_df = page_keywords(
        spark, corpus.write(tmp_path), k=2, max_similarity=limit
    )
    assert_rows_equal(keywords_df, [(FIRST, A, "MASK"), (FIRST, A, second)] * 2)
