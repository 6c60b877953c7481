"""Check the error bounds of approximate jobs, including on inputs that exceed sketch capacity."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from crawlgauge.plans.definitions import load_query
from crawlgauge.plans.index.estimates import approx_crawl_overlap, approx_distinct_pages
from crawlgauge.plans.links.structure import approx_heavy_link_targets
from crawlgauge.plans.text.frequency import approx_word_frequency_quantiles
from tests.compare import run_sql, tuples
from tests.corpus import FIRST, LAST, SECOND, Corpus, news_url


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write more distinct URLs, link targets and frequencies than the sketches track exactly."""
    corpus, rng = Corpus(), random.Random(0)
    for crawl, page_ids in {
        FIRST: range(30_000),
        SECOND: range(20_000, 45_000),
    }.items():
        for page_id in page_ids:
            corpus.capture(
                news_url(str(page_id), f"host{page_id % 9000}.example.uk"), crawl
            )
    for page_id in range(5000):
        links = [f"/{int(rng.paretovariate(0.12))}" for _ in range(30)]
        text = "covid " * rng.randrange(30) + " " * rng.randrange(200)
        corpus.page(
            news_url(f"page-{page_id}"), text, links, LAST, copies=1 + page_id % 2
        )
    return corpus.write(tmp_path_factory.mktemp("wide"))


@pytest.fixture(params=["sample_dir", "odd_dir", "wide_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(sql, data_dir, column):
    values_by_crawl = defaultdict(list)
    for row in run_sql(sql, data_dir).to_pylist():
        values_by_crawl[row["crawl"]].append(row[column])
    return values_by_crawl


def test_distinct_counts(spark, data_dir):
    fetched_sql = "SELECT * FROM crawl_index WHERE subset = 'warc'"
    columns = [
        query_grouped_values(fetched_sql, data_dir, "url"),
        query_grouped_values(fetched_sql, data_dir, "url_host_name"),
        query_grouped_values(load_query("topic_rows"), data_dir, "url"),
    ]
    for values in columns:
        values["all"] = [
            value for crawl_values in values.values() for value in crawl_values
        ]
    rows = tuples(approx_distinct_pages(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (crawl, len(v)) for crawl, v in columns[0].items()
    )
    for crawl, _, *estimates in rows:
        exact_counts = [len(set(values[crawl]) - {None}) for values in columns]
        assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_crawl_overlap(spark, data_dir):
    captured_urls = query_grouped_values(load_query("topic_rows"), data_dir, "url")
    urls = {crawl: set(crawl_urls) for crawl, crawl_urls in captured_urls.items()}
    rows = tuples(approx_crawl_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(combinations(sorted(urls), 2))
    for crawl_a, crawl_b, n_union, n_intersection in rows:
        exact_counts = len(urls[crawl_a] | urls[crawl_b]), len(
            urls[crawl_a] & urls[crawl_b]
        )
        assert (n_union, n_intersection) == pytest.approx(
            exact_counts, abs=0.03 * exact_counts[0]
        )
        assert 0 <= n_intersection <= n_union


def test_frequency_quantiles(spark, data_dir):
    values = query_grouped_values(
        load_query("word_frequency"), data_dir, "word_frequency"
    )
    rows = tuples(approx_word_frequency_quantiles(spark, data_dir))
    assert len(rows) == 5 * len(values)
    for crawl, percent, n_pages, estimate in rows:
        assert n_pages == len(values[crawl])
        ranks = [
            i
            for i, value in enumerate(sorted(values[crawl]), start=1)
            if value == estimate
        ]
        assert (
            min(abs(rank - percent / 100 * n_pages) for rank in ranks)
            <= 0.002 * n_pages + 1
        )


def test_heavy_link_targets(spark, data_dir):
    exact_counts = Counter(
        run_sql(load_query("link_edges"), data_dir)["dst"].to_pylist()
    )
    total = exact_counts.total()
    rows = tuples(approx_heavy_link_targets(spark, data_dir))
    assert {row[0] for row in rows} >= {
        dst for dst, n in exact_counts.items() if n >= 0.001 * total
    }
    for dst, n_links, n_total in rows:
        assert n_total == total
        assert (
            0.0005 * total
            <= exact_counts[dst]
            <= n_links
            <= exact_counts[dst] + 0.0005 * total
        )
