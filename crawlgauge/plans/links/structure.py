"""Link extraction and link graph structure for topic pages."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.operators import fetch, graph
from crawlgauge.operators.components import connected_components
from crawlgauge.operators.links import (
    drop_internal_links,
    extract_links,
    filter_pages_with_links,
)
from crawlgauge.operators.skew import repeat_rows
from crawlgauge.plans.study import Study
from crawlgauge.session import get_shuffle_partitions
from crawlgauge.sources.workspace import materialize

MODE_CRAWL_KEYS = ("mode", "crawl")

# Per-task sketches are first merged into this many groups, so no single task receives all of them.
SKETCH_MERGE_GROUPS = 64


def page_metadata(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Parse the response metadata of every topic row and report unreadable records."""
    study = Study(spark, data_dir, **options)
    array_sizes = {
        f"n_{name}": F.array_size(name) for name in ("head_links", "scripts", "links")
    }
    columns = ["crawl", "url", "src", "content_location", "base", *array_sizes]
    fetched = study.fetch_metadata().withColumns(array_sizes)
    fetched = materialize(fetched.select(*columns, "n_rows", "path", "drop_reason"))
    study.report_fetch("page_metadata", fetched, study.wat)
    return repeat_rows(fetch.kept(fetched))


def link_edges(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Extract every outgoing link of every topic row, with its resolved target and its origin."""
    study = Study(spark, data_dir, **options).keep_pages()
    return extract_links(repeat_rows(fetch.kept(study.fetch_metadata()), study.pages))


def prune_links(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the weighted PageRank input graph for both pruning modes."""
    edges = build_edges_by_mode(Study(spark, data_dir, **options))
    return graph.with_weights(edges, MODE_CRAWL_KEYS)


def page_degrees(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the in-degree and out-degree of every vertex in the unpruned graph."""
    return graph.degrees(build_edges(Study(spark, data_dir, **options)))


def host_link_graph(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the host-level graph of external links from topic pages for each crawl."""
    return graph.host_edges(
        build_edges(Study(spark, data_dir, **options), drop_internal_links)
    )


def link_components(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find each crawl's connected components after pruning. No rank flows between them."""
    return connected_components(build_pruned_edges(Study(spark, data_dir, **options)))


def approx_heavy_link_targets(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001, **options
) -> DataFrame:
    """Find targets that receive at least ``min_share`` of all links, without grouping by target.

    The frequent-items sketch never undercounts, and overcounts by less than half of ``min_share``.
    The result therefore includes every heavy hitter and no target below half of that share.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, not {min_share}")
    max_tracked = F.lit(math.ceil(10 / min_share))
    max_reported = F.lit(math.ceil(2 / min_share))
    links = link_edges(spark, data_dir, **options)
    partial_sketches = links.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_GROUPS))
    ).agg(
        F.call_function("approx_top_k_accumulate", F.col("dst"), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("n"),
    )
    # Without a grouping key, a task with no input would emit an empty sketch, which Spark fails on.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("n_total"),
    )
    top_targets = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_reported
    )
    return merged_sketch.select(
        F.inline(top_targets).alias("dst", "n_links"), "n_total"
    ).filter(F.col("n_links") >= min_share * F.col("n_total"))


def build_edges(study: Study, *steps: fetch.MetadataStep) -> DataFrame:
    """Build a study's distinct edges, unpruned except for links that ``steps`` filter out.

    Pages are repartitioned by source before their links are exploded, so deduplication and
    per-source counts need no further shuffle. The fetch returns one row per file and URL, even if
    the index contains duplicates.
    """
    pages = fetch.kept(study.fetch_metadata(*steps))
    # Set the partition count explicitly: pages are smaller than their exploded edges, so
    # coalescing by size would produce oversized partitions.
    pages_by_source = pages.repartition(
        get_shuffle_partitions(study.spark), "crawl", "src"
    )
    return graph.prune_edges(extract_links(pages_by_source), "none")


def build_pruned_edges(study: Study, mode: str = "closed") -> DataFrame:
    """Build a study's distinct, pruned edges and materialize them for reuse."""
    pages = fetch.kept(study.metadata)
    return materialize(
        graph.prune_edges(extract_links(pages), mode, filter_pages_with_links(pages))
    )


def build_edges_by_mode(study: Study) -> DataFrame:
    """Build edges labelled by pruning mode. The ``self`` graph is a subgraph of ``closed``."""
    is_self_loop = F.col("src") == F.col("dst")
    modes = F.when(is_self_loop, F.lit(["closed", "self"])).otherwise(F.lit(["closed"]))
    return build_pruned_edges(study).select(
        F.explode(modes).alias("mode"), *graph.EDGE_KEY
    )
