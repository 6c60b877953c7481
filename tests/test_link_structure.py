"""Tests for the structure of the unpruned link graph. All URLs and corrupt records are synthetic."""

from itertools import product

from crawlgauge.operators import graph
from crawlgauge.operators.links import drop_internal_links
from crawlgauge.plans.links.structure import build_edges, host_link_graph, page_degrees
from crawlgauge.plans.study import Study
from tests.compare import assert_rows_equal, tuples
from tests.corpus import FIRST, SECOND, Corpus, link_entries, news_url, wat_json


def test_page_degrees_merges_captures_with_same_source_url(spark, tmp_path):
    corpus, a, b, c = Corpus(), *map(news_url, "abc")
    corpus.page(a, "", [b, b, "covid-b", None], copies=3)
    corpus.page(a, "", [b, ""], file=1)
    corpus.capture(news_url("moved"), file=2)
    corpus.metadata(
        news_url("moved"), wat_json(a, {"Links": link_entries(b, c)}), file=2
    )
    corpus.page(a, "", [], SECOND)
    corpus.capture(a)["crawl"] = None
    expected = [
        (FIRST, a, 1, 3, True),
        (FIRST, b, 1, 0, False),
        (FIRST, c, 1, 0, False),
    ]
    expected += [
        (SECOND, a, 1, 1, True),
        (None, a, 0, 1, False),
        (None, b, 1, 0, False),
    ]
    assert_rows_equal(page_degrees(spark, corpus.write(tmp_path)), expected)


def test_drop_internal_links_keeps_only_external_links(spark, tmp_path):
    corpus = Corpus()
    external_links = ["https://out.org/", "//out.org/x"]
    internal_links = [
        "/x",
        "../y",
        "#top",
        "",
        news_url("b"),
        "HTTP://me@WWW.example.uk:80/",
    ]
    corpus.page(
        news_url("a"), "", [*internal_links, *external_links, "mailto:x@y", None]
    )
    corpus.capture(news_url("cut"))
    corpus.metadata(news_url("cut"), "{")
    metadata_df = Study(spark, corpus.write(tmp_path)).fetch_metadata(
        drop_internal_links
    )
    expected = [(external_links, None, None), (None, None, "invalid_json")]
    assert_rows_equal(metadata_df.select("links", "scripts", "drop_reason"), expected)


def test_drop_internal_links_preserves_cross_host_edges(spark, tmp_path):
    sources = [
        "https://a.uk/x/y",
        "HTTP://me@A.uk:80",
        "https://a.uk?q=/",
        "no host",
        "",
        None,
    ]
    bases = [
        None,
        "/z/",
        "//base.org",
        "http://[bad",
        "ftp://a.uk/",
        "https:/x/..//dots.org/",
    ]
    links = [
        "x",
        "/x",
        "../..",
        "",
        "#@x",
        "?@x",
        "@x",
        ".x",
        "https:x",
        "/.//x",
        "x//y",
        None,
    ]
    links += [
        "//a.uk",
        "//out.org",
        "https://a.uk@user.org/",
        news_url("a"),
        "http://[bad",
    ]
    corpus = Corpus()
    for case_id, (src, base, link) in enumerate(product(sources, bases, links)):
        url = news_url(str(case_id))
        head = {"Base": base, "Link": link_entries(link), "Scripts": []}
        corpus.capture(url, crawl=str(case_id), copies=2)
        payload = wat_json(
            src, {"Head": head}, **{"Content-Location": "http://header.org"}
        )
        corpus.metadata(url, payload, crawl=str(case_id))
    data_dir = corpus.write(tmp_path)
    expected = tuples(graph.host_edges(build_edges(Study(spark, data_dir))))
    hosts = {
        "base.org",
        "dots.org",
        "out.org",
        "user.org",
        "header.org",
        "www.example.uk",
    }
    assert hosts <= {dst_host for _, _, dst_host, *_ in expected}
    assert_rows_equal(host_link_graph(spark, data_dir), expected)
