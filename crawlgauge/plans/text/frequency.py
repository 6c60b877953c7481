"""Term frequency as a measure of a text's relevance to a topic."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.functions.common import bind, round_stable, string_array
from crawlgauge.functions.text import count_space_delimited_tokens, count_substring
from crawlgauge.operators import fetch, selection
from crawlgauge.operators.ordering import change_since_previous_crawl, weighted_median
from crawlgauge.operators.skew import weighted_count, repeat_rows
from crawlgauge.plans.datasets import WORD_FREQUENCY
from crawlgauge.plans.study import Study
from crawlgauge.sources.workspace import materialize

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def word_frequency(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the frequency of topic terms in each topic page and write it partitioned by crawl.

    Reports the topic row count per crawl and the pages without readable text.
    """
    return publish_frequencies(Study(spark, data_dir, **options))


def publish_frequencies(study: Study, fetched_df: DataFrame | None = None) -> DataFrame:
    """Write and report a study's word frequencies, computing them if ``fetched_df`` is None."""
    if fetched_df is None:
        fetched_df = materialize(study.fetch_texts(word_frequency=study.frequency))
    return study.publish_fetched("word_frequency", WORD_FREQUENCY, fetched_df)


def relevance_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Track the mean, exact median and maximum word frequency across crawls."""
    study = Study(spark, data_dir, **options)
    frequency = F.col("word_frequency")
    histogram_df = materialize(
        study.frequencies()
        .groupBy("crawl", "word_frequency")
        .agg(weighted_count().alias("n_rows"))
    )
    stats_df = histogram_df.groupBy("crawl").agg(
        weighted_count().alias("n_pages"),
        weighted_count(frequency > 0).alias("n_mentioning"),
        (F.sum(frequency * F.col("n_rows")) / weighted_count()).alias("mean_frequency"),
        F.max(frequency).alias("max_frequency"),
    )
    medians_df = weighted_median(histogram_df, ["crawl"], "word_frequency", "n_rows")
    return study.tables.crawl_rows.join(
        stats_df.join(medians_df, "crawl"), "crawl", "left"
    ).select(
        "crawl",
        F.zeroifnull("n_pages").alias("n_pages"),
        F.zeroifnull("n_mentioning").alias("n_mentioning"),
        "mean_frequency",
        F.col("median").alias("median_frequency"),
        "max_frequency",
        round_stable(change_since_previous_crawl("mean_frequency")).alias(
            "mean_change"
        ),
    )


def approx_word_frequency_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    **options,
) -> DataFrame:
    """Estimate word frequency quantiles per crawl, for choosing thresholds and bounds."""
    frequencies_df = repeat_rows(Study(spark, data_dir, **options).frequencies())
    fractions = [percent / 100 for percent in percents]
    return (
        frequencies_df.groupBy("crawl")
        .agg(
            F.count("*").alias("n_pages"),
            F.percentile_approx("word_frequency", fractions, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        .select("*", F.posexplode(F.lit(list(percents))).alias("place", "percent"))
        .select(
            "crawl",
            "percent",
            "n_pages",
            F.col("values")[F.col("place")].alias("word_frequency"),
        )
    )


def term_hits_by_crawl(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count occurrences of each topic text term per crawl, across all pages regardless of URL."""
    study = Study(spark, data_dir, **options)
    terms = study.topic.counted_terms
    text = F.col("payload").cast("string")
    hits = F.array(*(count_substring(F.lower(text), term) for term in terms)).cast(
        "array<bigint>"
    )
    # Compute counts before deduplicating records to avoid shuffling the text.
    counts_df = (
        study.tables.chosen(study.tables.read("wet_records"))
        .filter((F.col("rec_type") == "conversion") & F.is_valid_utf8(text))
        .select(
            "crawl",
            "path",
            "ordinal",
            hits.alias("hits"),
            count_space_delimited_tokens(text).alias("pieces"),
        )
        .distinct()
    )
    term_hits = F.inline(F.arrays_zip(string_array(terms), "hits")).alias("term", "n")
    return (
        counts_df.select("crawl", "pieces", term_hits)
        .groupBy("crawl", "term")
        .agg(
            F.count("*").alias("n_texts"),
            F.count_if(F.col("n") > 0).alias("n_texts_hit"),
            F.sum("n").alias("n_hits"),
            F.sum("pieces").alias("n_pieces"),
        )
        .withColumn("frequency", F.col("n_hits") / F.col("n_pieces"))
    )


def multi_topic_word_frequency(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute each page's word frequency for every tracked topic it matches, in a single pass."""
    study = Study(spark, data_dir, **options)
    topics = selection.read_topics(study.tables.read("topic_rules"))
    pages_df = selection.distinct_pages(
        selection.rows_by_topic(study.tables.index, topics),
        topics=F.collect_set("topic"),
    )

    def count_hits_by_topic(text: Column) -> Column:
        def build_map_entry(rule: Column) -> Column:
            zero = F.lit(0).cast("long")
            hits = F.aggregate(
                rule["text_terms"],
                zero,
                lambda acc, term: acc + count_substring(text, term),
            )
            return F.struct(rule["topic"], hits)

        # Records have no TLD column, so count hits for every topic that matches the URL.
        return F.map_from_entries(
            F.transform(selection.matching_topics(topics), build_map_entry)
        )

    matches_any_topic = reduce(
        or_,
        (topic.matches_url(F.col("target_uri")) for topic in topics.values()),
        F.lit(False),
    )
    metrics = {
        "hits": bind(F.lower("text"), count_hits_by_topic),
        "pieces": count_space_delimited_tokens(F.col("text")),
    }
    source = study.record_source("wet", pages_df, matches_any_topic)
    fetched_df = fetch.fetch_text(
        pages_df, source.read(partial(fetch.measure_texts, **metrics))
    )
    n_hits = F.col("hits")[F.col("topic")]
    return (
        fetch.kept(fetched_df)
        .withColumn("topic", F.explode("topics"))
        .select(
            "topic",
            *selection.PAGE_KEY,
            n_hits.alias("n_hits"),
            (n_hits / F.col("pieces")).alias("word_frequency"),
        )
    )
