"""Outgoing link extraction from parsed page metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.urls import is_valid_link, resolve_url, url_host

HEADER_ORIGIN = "header"

# Maps each edge origin to the metadata column that holds its links.
LIST_ORIGINS = {"head_link": "head_links", "script": "scripts", "body": "links"}


def extract_links(metadata: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(crawl, src, dst, origin)`` and ``extra_cols`` for every link, including duplicates.

    A Content-Location header is used verbatim. HTML links are resolved against the page's base
    URL, and invalid ones are skipped. A non-null array with no valid links produces a self-loop,
    which keeps the page in the graph.
    """
    location = F.col("content_location")
    arrays = {HEADER_ORIGIN: F.when(location.isNotNull(), F.array(location))}
    arrays |= {
        origin: F.filter(column, is_valid_link)
        for origin, column in LIST_ORIGINS.items()
    }
    origin_structs = [
        F.struct(F.lit(origin).alias("origin"), links.alias("links"))
        for origin, links in arrays.items()
    ]
    page_cols = ("crawl", "src", *extra_cols)
    link = F.col("link")
    target = (
        F.when(link.isNull(), F.col("src"))
        .when(F.col("origin") == HEADER_ORIGIN, link)
        .otherwise(resolve_url(F.col("base"), link))
    )
    return (
        metadata.withColumn("base", resolve_base_url(F.col("src"), F.col("base")))
        .select(*page_cols, "base", F.inline(F.array(*origin_structs)))
        .filter(F.col("links").isNotNull())
        .select(*page_cols, "base", "origin", F.explode_outer("links").alias("link"))
        .select("crawl", "src", target.alias("dst"), "origin", *extra_cols)
    )


def count_links() -> Column:
    """Count the rows :func:`extract_links` would return for a page, without exploding its links."""
    count = F.col("content_location").isNotNull().cast("int")
    for column in map(F.col, LIST_ORIGINS.values()):
        n_valid = F.array_size(F.filter(column, is_valid_link))
        count += F.when(column.isNull(), 0).otherwise(F.greatest(n_valid, F.lit(1)))
    return count


def filter_pages_with_links(metadata: DataFrame) -> DataFrame:
    """Keep the pages for which :func:`extract_links` returns at least one row."""
    return metadata.dropna(
        how="all", subset=["content_location", *LIST_ORIGINS.values()]
    )


def drop_internal_links(parsed: DataFrame) -> DataFrame:
    """Drop same-host links from the ``wat`` struct of parsed records.

    Links aren't resolved here, so a few internal ones remain, and an emptied array still produces
    a self-loop. Cross-host edges are unaffected.
    """
    wat = F.col("wat")
    host_cols = {
        "_own_host": url_host(wat["src"]),
        "_base_host": url_host(resolve_base_url(wat["src"], wat["base"])),
    }

    def may_be_external(link: Column) -> Column:
        # Only links containing "//" can specify a host. Others inherit the base host or have none.
        host = F.when(link.contains("//"), url_host(link)).otherwise(
            F.col("_base_host")
        )
        return ~host.eqNullSafe(F.col("_own_host"))

    filtered_wat = wat
    for name in LIST_ORIGINS.values():
        filtered_wat = filtered_wat.withField(
            name, F.filter(wat[name], may_be_external)
        )
    return (
        parsed.withColumns(host_cols).withColumn("wat", filtered_wat).drop(*host_cols)
    )


def resolve_base_url(url: Column, declared_base: Column) -> Column:
    """Return the base URL for a page's links: its declared base if valid, else the page URL."""
    return F.when(
        is_valid_link(declared_base), resolve_url(url, declared_base)
    ).otherwise(url)
