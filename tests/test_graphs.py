"""Test edge pruning, PageRank and connected components against known and brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from crawlgauge.operators import components, graph, pagerank
from crawlgauge.operators.components import connected_components
from tests import plain
from tests.compare import assert_rows_equal


def make_edges_df(spark, graphs):
    rows = [(crawl, *edge) for crawl, edges in graphs.items() for edge in edges]
    return spark.createDataFrame(rows, "crawl string, src string, dst string")


def random_edges(seed, n_vertices, n_edges):
    rng = random.Random(seed)
    vertices = ["", "é", "😷", "\uffff", *map(str, range(n_vertices))]
    return sorted(
        {(rng.choice(vertices), rng.choice(vertices)) for _ in range(n_edges)}
    )


def cycle_edges(length):
    return [(f"{length}:{i}", f"{length}:{(i + 1) % length}") for i in range(length)]


GRAPHS = {
    "dense": random_edges(1, 20, 90),
    "sparse": random_edges(2, 60, 45),
    "loop": cycle_edges(1),
}


def expected_ranks(graphs, rank_fn):
    return [
        (crawl, *item)
        for crawl, edges in graphs.items()
        for item in rank_fn(edges).items()
    ]


@pytest.mark.parametrize(
    ("mode", "kept"), [("closed", "ab ba cc"), ("self", "cc"), ("none", "ab ba cc ax")]
)
def test_prune_edges_by_mode(spark, mode, kept):
    links_df = make_edges_df(
        spark, {"one": ["ab", "ab", "ba", "cc", "ax"], "other": ["xy"]}
    )
    edges_df = graph.prune_edges(links_df, mode).filter(F.col("crawl") == "one")
    assert_rows_equal(edges_df, [("one", *edge) for edge in kept.split()])


def test_prune_mode_none_deduplicates_and_preserves_nulls(spark):
    values = ("a", "A", "", None)
    edges = [
        (crawl, src, dst) for crawl in ("one", None) for src in values for dst in values
    ]
    edges += [("one", "only null", None), ("one", "no null", "a")]
    links_df = spark.createDataFrame(edges * 3, "crawl string, src string, dst string")
    assert_rows_equal(graph.prune_edges(links_df, "none"), edges)
    assert graph.prune_edges(links_df.limit(0), "none").isEmpty()


def test_host_edges_counts_each_page_once_per_target_host(spark):
    sources = ("http://a.uk/1", "https://A.uk/2", "no host", None)
    targets = (
        "http://b.uk/",
        "http://c.uk/",
        "https://me@B.uk:1",
        "http://a.uk/",
        "",
        None,
    )
    crawls = ("one", None)
    rows = [(crawl, src, dst) for crawl in crawls for src in sources for dst in targets]
    edges_df = spark.createDataFrame(rows, "crawl string, src string, dst string")
    counts = [("a.uk", "b.uk", 4, 2), ("a.uk", "c.uk", 2, 2)]
    assert_rows_equal(
        graph.host_edges(edges_df), [(c, *row) for c in crawls for row in counts]
    )


def test_invalid_parameters_raise_value_error(spark):
    edges_df = make_edges_df(spark, GRAPHS)
    with pytest.raises(ValueError, match="mode"):
        graph.prune_edges(edges_df, "open")
    with pytest.raises(ValueError, match="reset"):
        pagerank.rank(edges_df, reset=0)


def test_ranks_match_graphx(spark, tmp_path):
    edges = ["12", "13", "23", "31", "43", "35", "66"]
    (tmp_path / "edges").write_text("".join(f"{src} {dst}\n" for src, dst in edges))
    jvm = spark._jvm.org.apache.spark
    storage_level = jvm.storage.StorageLevel.MEMORY_ONLY()
    graphx_graph = jvm.graphx.GraphLoader.edgeListFile(
        spark._jsc.sc(), str(tmp_path / "edges"), False, 1, storage_level, storage_level
    )
    graphx_ranks = graphx_graph.ops().staticPageRank(10, 0.15).vertices().collect()
    expected = [("c", str(vertex._1()), vertex._2()) for vertex in graphx_ranks]
    assert_rows_equal(pagerank.rank(make_edges_df(spark, {"c": edges})), expected)


@pytest.mark.parametrize(
    ("reset", "iterations", "mostly_sinks"),
    [(0.3, 12, False), (0.15, 3, True), (0.15, 0, False)],
)
def test_ranks_match_reference_implementation(spark, reset, iterations, mostly_sinks):
    ranks_df = pagerank.rank(
        make_edges_df(spark, GRAPHS), reset, iterations, mostly_sinks=mostly_sinks
    )
    assert_rows_equal(
        ranks_df, expected_ranks(GRAPHS, lambda e: plain.pagerank(e, reset, iterations))
    )


def test_splitting_hub_vertices_preserves_ranks(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "HUB_OUT_DEGREE", 2)
    ranks_df = pagerank.rank(make_edges_df(spark, GRAPHS), iterations=3)
    assert_rows_equal(
        ranks_df, expected_ranks(GRAPHS, lambda e: plain.pagerank(e, iterations=3))
    )


def test_short_vertex_key_collisions_do_not_affect_ranks(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "short_vertex_key", lambda url, by: F.length(url))
    ranks_df = pagerank.rank(make_edges_df(spark, GRAPHS), iterations=3)
    assert_rows_equal(
        ranks_df, expected_ranks(GRAPHS, lambda e: plain.pagerank(e, iterations=3))
    )


def test_converged_ranks_are_within_tolerance_of_exact_solution(spark):
    leaf_edges = [(f"leaf {i}", f"{1 + i % 4}:0") for i in range(40)]
    graphs = GRAPHS | {
        "traps": [
            *cycle_edges(1),
            *cycle_edges(2),
            *cycle_edges(3),
            *cycle_edges(4),
            *leaf_edges,
        ]
    }
    result = pagerank.rank_until_converged(make_edges_df(spark, graphs))
    exact_ranks = expected_ranks(graphs, plain.pagerank_limit)
    expected = {(crawl, vertex): rank for crawl, vertex, rank in exact_ranks}
    actual = {(row.crawl, row.id): row.pagerank for row in result.ranks.collect()}
    assert actual == pytest.approx(expected, rel=1e-3)
    assert_rows_equal(
        result.ranks.drop("pagerank"), expected_ranks(graphs, plain.pagerank)
    )
    assert result.iterations > 10 and 0 <= result.last_change < 1e-4


def test_rank_levels_group_consecutive_values_within_tolerance(spark):
    values = [1.0, 1.0, 1.0000009, 1.0000018, 1.0000029, 2.0]
    ranks_df = spark.createDataFrame(
        [("c", value) for value in values], ["crawl", "pagerank"]
    )
    expected = [("c", 1, 1.0, 4), ("c", 2, 1.0000029, 1), ("c", 3, 2.0, 1)]
    assert_rows_equal(pagerank.assign_rank_levels(ranks_df, ["crawl"]), expected)


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_on_random_graphs_and_long_chain(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    vertex_ids = random.Random(3).sample(range(300), 300)
    graphs = GRAPHS | {
        "chain": [(str(a), str(b)) for a, b in zip(vertex_ids, vertex_ids[1:])]
    }
    expected = [
        (crawl, vertex, min(component), len(component))
        for crawl, edges in graphs.items()
        for component in plain.components(edges)
        for vertex in component
    ]
    assert_rows_equal(connected_components(make_edges_df(spark, graphs)), expected)
