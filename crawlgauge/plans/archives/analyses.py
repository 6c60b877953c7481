"""The main analyses, run directly on compressed archives.

Only archives referenced by topic pages are decompressed, each once. Missing and corrupt files are
reported, and records read before the corruption are still included. Any other batch job that reads
topic page text or links can run the same way with ``packed=True``.
"""

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.plans.emotions.labelling import negative_pages
from crawlgauge.plans.keywords.extraction import page_keywords
from crawlgauge.plans.links.ranking import pagerank
from crawlgauge.plans.text.frequency import word_frequency


def archive_word_frequency(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute and write the word frequency of topic pages from WET archives."""
    return word_frequency(spark, data_dir, packed=True, **options)


def archive_page_keywords(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Extract and write the keywords of topic pages from WET archives."""
    return page_keywords(spark, data_dir, packed=True, **options)


def archive_pagerank(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute PageRank for topic pages from WAT archives and write the link graph."""
    return pagerank(spark, data_dir, packed=True, **options)


def archive_negative_pages(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return topic rows labelled with sadness, anger or fear, using text from WET archives."""
    return negative_pages(spark, data_dir, packed=True, **options)
