"""Link graphs as ``(crawl, src, dst)`` edge lists. Each crawl is a separate graph.

Where a function takes ``by``, those columns identify the graph instead of ``crawl``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlgauge.functions.urls import url_host
from crawlgauge.operators.skew import make_bloom_prefilter, lookup

BY_CRAWL = ("crawl",)
EDGE_KEY = ("crawl", "src", "dst")
PRUNING_MODES = ("closed", "self", "none")


def prune_edges(
    links: DataFrame, mode: str = "closed", sources: DataFrame | None = None
) -> DataFrame:
    """Return the distinct edges in ``links``, filtered according to ``mode``.

    ``closed`` keeps edges to pages that have outgoing links, and reads ``links`` twice unless
    their ``(crawl, src)`` are given as ``sources``; ``self`` keeps only self-loops; ``none`` keeps
    all edges.
    """
    if mode not in PRUNING_MODES:
        raise ValueError(f"mode must be one of {PRUNING_MODES}, not {mode!r}")
    edges = links.select(*EDGE_KEY)
    if mode == "closed":
        sources = links if sources is None else sources
        sources = sources.select("crawl", F.col("src").alias("dst")).distinct()
        # Most links point outside the graph, so drop them before any shuffle. Deduplicate before
        # the join, since identical rows compress too well for their key to be detected as skewed.
        candidates = edges.transform(make_bloom_prefilter(sources)).distinct()
        return lookup(candidates, sources, ["crawl", "dst"])
    if mode == "self":
        return edges.filter(F.col("src").eqNullSafe(F.col("dst"))).distinct()
    return (
        edges.withColumn("_first", _is_first_link_to("dst"))
        .filter("_first")
        .drop("_first")
    )


def with_weights(
    edges: DataFrame, by: Sequence[str] = BY_CRAWL, strength_col: str | None = None
) -> DataFrame:
    """Add ``weight``: each edge's strength divided by the total for its source.

    Without ``strength_col``, every edge has a strength of 1. Reads ``edges`` twice.
    """
    strength = F.col(strength_col) if strength_col else F.lit(1)
    totals = edges.groupBy(*by, "src").agg(F.sum(strength).alias("_total"))
    weighted = lookup(edges, totals, [*by, "src"])
    return weighted.select(*edges.columns, (strength / F.col("_total")).alias("weight"))


def vertices(edges: DataFrame, by: Sequence[str] = BY_CRAWL) -> DataFrame:
    """Return the ``id`` of every distinct source or destination vertex."""
    return edges.select(*by, F.explode(F.array("src", "dst")).alias("id")).distinct()


def degrees(edges: DataFrame, by: Sequence[str] = BY_CRAWL) -> DataFrame:
    """Return ``id, in_degree, out_degree, has_self_loop`` per vertex. Expects distinct edges."""
    endpoints = edges.select(
        *by,
        (F.col("src") == F.col("dst")).alias("is_loop"),
        F.posexplode(F.array("src", "dst")).alias("end", "id"),
    )
    return endpoints.groupBy(*by, "id").agg(
        F.count_if(F.col("end") == 1).alias("in_degree"),
        F.count_if(F.col("end") == 0).alias("out_degree"),
        F.bool_or("is_loop").alias("has_self_loop"),
    )


def host_edges(edges: DataFrame) -> DataFrame:
    """Count links and source pages per pair of different hosts. Expects distinct page edges."""
    hosts = F.struct(
        url_host(F.col("src")).alias("src_host"),
        url_host(F.col("dst")).alias("dst_host"),
    )
    return (
        edges.select("crawl", "src", F.inline(F.array(hosts)))
        .filter(F.col("src_host") != F.col("dst_host"))
        .withColumn("_first", _is_first_link_to("dst_host"))
        .groupBy("crawl", "src_host", "dst_host")
        .agg(F.count("*").alias("n_links"), F.count_if("_first").alias("n_pages"))
    )


def vertex_key(url: str, by: Sequence[str] = BY_CRAWL) -> Column:
    """Return a digest of graph key and URL for iterative steps to shuffle instead of strings."""
    return digest(F.concat_ws("\n", *by, url))


def short_vertex_key(url: str, by: Sequence[str] = BY_CRAWL) -> Column:
    """Return a 64-bit hash of graph key and URL. Callers must check for collisions."""
    return F.xxhash64(*by, url)


def digest(value: Column) -> Column:
    """Return 128 bits of SHA-256: compact, with negligible collision risk for trillions of values."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def _is_first_link_to(target: str) -> Column:
    """Return true for exactly one of a page's links to each ``target``.

    When links are partitioned by source this needs only one sort, whereas a distinct aggregate
    would hold two hash tables in the same task.
    """
    return (
        F.row_number().over(Window.partitionBy("src", "crawl", target).orderBy(target))
        == 1
    )
