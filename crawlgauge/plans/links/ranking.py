"""PageRank jobs for pages and hosts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlgauge.functions.common import round_stable
from crawlgauge.operators import fetch, graph
from crawlgauge.operators.links import count_links, filter_pages_with_links
from crawlgauge.operators.pagerank import (
    ITERATIONS,
    RESET_PROBABILITY,
    rank,
    assign_rank_levels,
    rank_until_converged,
    with_bias,
)
from crawlgauge.operators.scoring import max_frequency_per_url
from crawlgauge.plans.datasets import RANKED_EDGES, RANKED_VERTICES
from crawlgauge.plans.links.structure import (
    MODE_CRAWL_KEYS,
    build_edges,
    build_edges_by_mode,
    build_pruned_edges,
)
from crawlgauge.plans.study import Study
from crawlgauge.session import run_concurrently
from crawlgauge.sources.workspace import materialize


def pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
    pruning: str = "closed",
    **options,
) -> DataFrame:
    """Run PageRank on the links between topic pages and write the ranked graph per crawl.

    Reports the number of extracted links and the pages without readable metadata.
    """
    return publish_ranks(Study(spark, data_dir, **options), reset, iterations, pruning)


def publish_ranks(
    study: Study,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
    pruning: str = "closed",
) -> DataFrame:
    """Run :func:`pagerank` as a stage of a study."""
    source_pages = filter_pages_with_links(fetch.kept(study.metadata))
    link_counts = source_pages.groupBy("crawl").agg(
        F.sum(F.col("n_rows") * count_links()).alias("n_links")
    )

    def publish_graph() -> DataFrame:
        edges = materialize(graph.with_weights(build_pruned_edges(study, pruning)))
        ranks, _ = run_concurrently(
            study.spark,
            lambda: study.publish(RANKED_VERTICES, rank(edges, reset, iterations)),
            lambda: study.publish(RANKED_EDGES, edges),
        )
        return ranks

    ranks, *_ = run_concurrently(
        study.spark,
        publish_graph,
        lambda: study.report_fetch("pagerank", study.metadata, study.wat),
        lambda: study.store.report("pagerank_links", link_counts),
    )
    return ranks


def compute_page_ranks(study: Study) -> DataFrame:
    """Compute ``(crawl, id, pagerank)`` with default settings, without publishing the result."""
    return rank(build_pruned_edges(study))


def sampled_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = 0,
    **options,
) -> DataFrame:
    """Run PageRank on a deterministic sample of topic pages, as a cheap trial of the full job."""
    return compute_page_ranks(
        Study(spark, data_dir, sample=(fraction, seed), **options)
    )


def distinct_ranks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List each graph's distinct rank levels to detect pruning that gives all pages equal rank."""
    ranks = rank(
        build_edges_by_mode(Study(spark, data_dir, **options)), by=MODE_CRAWL_KEYS
    )
    return assign_rank_levels(ranks, MODE_CRAWL_KEYS)


def pagerank_converged(
    spark: SparkSession, data_dir: str, *, tolerance: float = 1e-3, **options
) -> DataFrame:
    """Run PageRank to convergence to check whether ten iterations are enough.

    Reports the iteration count and the maximum rank change in the final iteration.
    """
    study = Study(spark, data_dir, **options)
    result = rank_until_converged(build_pruned_edges(study), tolerance=tolerance)
    metrics = {"iterations": result.iterations, "last_change": result.last_change}
    study.store.report("pagerank_convergence", [metrics])
    return result.ranks.withColumnRenamed("early_pagerank", "pagerank_10")


def pagerank_unpruned(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run PageRank on the unpruned graph, including link targets that were never captured."""
    edges = materialize(build_edges(Study(spark, data_dir, **options)))
    nodes = graph.degrees(edges).select(
        "crawl", "id", (F.col("out_degree") > 0).alias("is_source")
    )
    ranks = rank(edges, nodes=nodes, mostly_sinks=True)
    return ranks.select("crawl", "id", "pagerank", "is_source")


def host_pagerank(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run PageRank on the hosts of topic pages and their link targets, across all crawls."""
    edges = materialize(
        graph.host_edges(build_edges(Study(spark, data_dir, **options)))
        .groupBy(F.col("src_host").alias("src"), F.col("dst_host").alias("dst"))
        .agg(F.lit("all crawls").alias("crawl"), F.sum("n_links").alias("n_links"))
    )
    return rank(edges, nodes=graph.degrees(edges), strength="n_links").select(
        F.col("id").alias("host"),
        "pagerank",
        F.col("in_degree").alias("n_linking_hosts"),
    )


def topic_biased_pagerank(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run personalized PageRank, giving more weight to links from topic-relevant pages."""
    study = Study(spark, data_dir, **options).keep_pages()
    edges = build_pruned_edges(study)
    relevance = max_frequency_per_url(study.frequencies()).withColumnRenamed(
        "url", "id"
    )
    nodes = graph.vertices(edges).join(relevance, ["crawl", "id"], "left")
    return rank(edges, nodes=with_bias(nodes, "word_frequency"))


def pagerank_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each page's PageRank change since the previous crawl in which it was ranked."""
    page_window = Window.partitionBy("id").orderBy("crawl")
    return (
        compute_page_ranks(Study(spark, data_dir, **options))
        .withColumn("previous_crawl", F.lag("crawl").over(page_window))
        .withColumn("previous_pagerank", F.lag("pagerank").over(page_window))
        .filter(F.col("previous_crawl").isNotNull())
        .withColumn(
            "rank_change", round_stable(F.col("pagerank") - F.col("previous_pagerank"))
        )
    )
