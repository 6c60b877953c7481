"""Tests for query plan scalability: scan pruning, shuffled columns and data skew."""

import random
import re
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crawlgauge.operators import fetch, ordering, pagerank, skew
from crawlgauge.operators.validation import find_invalid_rows
from crawlgauge.plans.emotions.labelling import keyword_emotions
from crawlgauge.plans.links.structure import (
    build_edges,
    host_link_graph,
    page_degrees,
    build_pruned_edges,
)
from crawlgauge.plans.study import Study
from crawlgauge.sources.tables import MAX_SMALL_ROWS_SETTING, collect_small
from crawlgauge.sources.workspace import get_checkpoint_dir
from crawlgauge.streaming.pages import PagesByFile
from tests.compare import assert_rows_equal
from tests.corpus import FIRST, SECOND, Corpus, file_path, news_url

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def shuffled_columns(formatted_plan):
    return " ".join(re.findall(r"\) Exchange\nInput.*", formatted_plan))


def shuffle_keys(simple_plan):
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", simple_plan)
    return [re.sub(r"#\d+", "", columns) for columns in keys]


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_frequencies_prune_scans_and_do_not_shuffle_text(spark, odd_dir, plan):
    plan_text = plan(
        Study(spark, odd_dir).frequencies().select("url", "word_frequency")
    )
    assert (
        "EqualTo(url_host_tld,uk)" in plan_text and "EqualTo(subset,warc)" in plan_text
    )
    assert "url_host_name" not in plan_text and "Python" not in plan_text
    exchanges = re.findall(r"\) Exchange\nInput.*", plan_text)
    assert exchanges and not any(
        re.search("payload|text", columns) for columns in exchanges
    )


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("kind", ["wet", "wat"])
def test_crawl_filter_is_pushed_down_to_record_scan(spark, odd_dir, plan, kind, packed):
    plan_text = plan(
        getattr(Study(spark, odd_dir, crawls=[SECOND], packed=packed), kind).records
    )
    assert f"GreaterThanOrEqual(path,crawl-data/{SECOND}/" in plan_text
    assert (
        f"EqualTo(crawl,{SECOND})" in plan_text
        and f"StringEndsWith(path,.{kind}.gz)" in plan_text
    )


def test_index_row_can_reference_file_from_another_crawl(spark, tmp_path):
    corpus, url = Corpus(), news_url("a")
    corpus.capture(url, SECOND, warc_filename=file_path(FIRST))
    corpus.text(url, "covid", FIRST)
    frequencies_df = Study(spark, corpus.write(tmp_path), crawls=[SECOND]).frequencies()
    assert_rows_equal(frequencies_df.select("crawl", "word_frequency"), [(SECOND, 1.0)])


def test_keyword_emotions_does_not_shuffle_text(spark, odd_dir, plan):
    agg_columns = re.findall(
        r"partial_min_by\((\w+)#", plan(keyword_emotions(spark, odd_dir))
    )
    assert set(agg_columns) == {"_decodes", "keywords", "emotion"}


def test_sampling_runs_before_record_parsing(spark, odd_dir, plan):
    plan_text = plan(Study(spark, odd_dir, sample=(0.5, 0)).fetch_metadata(), "simple")
    assert re.search(r"from_json(.*\n)+.*Filter .*md5\(.*target_uri", plan_text)


def test_pagerank_avoids_edge_sort_and_vertex_shuffle_by_crawl(
    spark, odd_dir, plan, monkeypatch
):
    edges_df = build_pruned_edges(Study(spark, odd_dir))
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(df)
        return df.checkpoint()

    monkeypatch.setattr(pagerank, "materialize", spy_materialize)
    plan_text = plan(pagerank.rank(edges_df), "simple")
    assert (
        "BroadcastHashJoin" in plan_text
        and plan_text.count("Exchange hashpartitioning") == 1
    )
    assert "Sort" not in plan(materialized_dfs[-1], "simple")


def test_validation_filters_before_shuffling_full_rows(spark, odd_dir, plan):
    tables = Study(spark, odd_dir).tables
    plan_text = plan(
        find_invalid_rows(tables.index, tables.read("crawl_list")), "simple"
    )
    map_stage = re.split(
        "Exchange", re.split(r"Exchange .*url_host_name", plan_text)[1]
    )[0]
    assert re.search(r"Filter .*warc_record_length", map_stage)


def test_fetch_above_broadcast_limit_does_not_shuffle_content(
    spark, odd_dir, plan, monkeypatch
):
    monkeypatch.setattr(fetch, "MAX_BROADCAST_BYTES", -1)
    tables = Study(spark, odd_dir).tables
    shuffled = shuffled_columns(
        plan(fetch.fetch_responses(tables.index, tables.archives()))
    )
    assert shuffled and "content" not in shuffled


def test_batch_reads_only_pages_for_its_files(spark, odd_dir, plan):
    batch_df = spark.createDataFrame([(file_path(SECOND, "wet"),)], ["path"])
    pages = PagesByFile(Study(spark, odd_dir).rows)
    assert "EqualTo(bucket," in plan(pages.of(batch_df))
    assert_rows_equal(pages.of(batch_df).select("crawl"), [(SECOND,)] * 2)
    assert pages.of(batch_df.limit(0)).isEmpty()


def test_collect_small_row_limit_is_configurable(spark, configure):
    configure({MAX_SMALL_ROWS_SETTING: "3"})
    assert len(collect_small(spark.range(3), "a list")) == 3
    with pytest.raises(ValueError, match=MAX_SMALL_ROWS_SETTING):
        collect_small(spark.range(4), "a list")


def test_expensive_expressions_are_evaluated_once(spark, odd_dir, plan):
    assert plan(page_degrees(spark, odd_dir), "simple").count("from_json") == 1
    plan_text = plan(keyword_emotions(spark, odd_dir), "simple")
    assert (
        plan_text.count("ArrowEvalPython") == plan_text.count("regexp_extract_all") == 1
    )


def test_host_graph_drops_internal_links_before_shuffle(spark, odd_dir, plan):
    plan_text = plan(host_link_graph(spark, odd_dir), "simple")
    (parse_stage,) = (
        stage for stage in plan_text.split("Exchange") if "from_json" in stage
    )
    assert "_own_host" in parse_stage and plan_text.count("from_json") == 1
    assert shuffle_keys(plan_text)[:2] == ["crawl, src_host, dst_host", "crawl, src"]


def test_page_degrees_reuses_page_partitioning(spark, odd_dir, plan):
    keys = shuffle_keys(plan(page_degrees(spark, odd_dir), "simple"))
    assert keys[:2] == ["crawl, id", "crawl, src"]


def test_unpruned_links_are_shuffled_by_page(spark, odd_dir, plan):
    keys = shuffle_keys(plan(build_edges(Study(spark, odd_dir)), "simple"))
    assert keys[0] == "crawl, src" and not any("dst" in columns for columns in keys)


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_links_from_one_host_to_one_target_are_not_skewed(
    spark, tmp_path, configure, setting
):
    configure({f"spark.sql.{setting}": "20"})
    corpus = Corpus()
    for page_id in range(1000):
        corpus.page(news_url(str(page_id)), "", ["https://out.org/"])
    assert largest_task_share(build_edges(Study(spark, corpus.write(tmp_path)))) < 0.1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_splits_skewed_join_key(spark, configure, how):
    configure(NO_COALESCE_CONF)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 60_000, numPartitions=16).select(
        join_key, F.rand(0).alias("value")
    )
    joined_df = skew.lookup(
        df, df.groupBy("key").agg(F.min("value").alias("low")), ["key"], how
    )
    assert (
        largest_task_share(joined_df.filter(F.col("value") >= F.zeroifnull("low")))
        < 0.1
    )


def test_repeat_rows_distributes_hot_key_across_tasks(spark, configure):
    configure(NO_COALESCE_CONF)
    counts = [("hot", 100_001), ("piece", skew.REPEATS_PER_CHUNK), ("single", 1)]
    repeated_df = skew.repeat_rows(spark.createDataFrame(counts, ["key", "n_rows"]))
    assert_rows_equal(repeated_df.groupBy("key").count(), counts)
    assert largest_task_share(repeated_df) < 0.2


@pytest.mark.parametrize(("n_rows", "shuffles"), [(3, False), (5000, True)])
def test_repeat_rows_shuffles_wide_rows_only_for_large_counts(
    spark, plan, n_rows, shuffles
):
    df = spark.range(2).withColumn("n_rows", F.lit(n_rows))
    repeated_df = skew.repeat_rows(df, counts=df)
    assert ("Exchange" in plan(repeated_df)) == shuffles
    assert repeated_df.count() == 2 * n_rows


def test_bloom_prefilter_has_no_false_negatives(spark, monkeypatch):
    df = spark.range(10_000)
    keys_df = spark.range(500)
    assert_rows_equal(df.transform(skew.make_bloom_prefilter(keys_df)), keys_df)
    monkeypatch.setattr(skew, "FILTER_WORDS", 64)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    candidate_ids = {
        row.id for row in df.transform(skew.make_bloom_prefilter(keys_df)).collect()
    }
    assert set(range(500)) < candidate_ids and len(candidate_ids) < 1500
    assert_rows_equal(skew.filter_by_keys(df, keys_df), keys_df)


def test_top_k_and_weighted_median_across_range_partitions(spark, configure):
    configure(NO_COALESCE_CONF | {"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    rng = random.Random(0)
    groups = {
        "hot": [(rng.random(), rng.randint(1, 4)) for _ in range(500)],
        "even": [(1.0, 2), (2.0, 1), (4.0, 1)],
        "single": [(7.0, 1)],
    }
    df = spark.createDataFrame(
        [(name, *item) for name, items in groups.items() for item in items],
        ["name", "value", "n"],
    )
    expected_top_k = [
        (name, *item, position)
        for name, items in groups.items()
        for position, item in enumerate(sorted(items, reverse=True)[:400], start=1)
    ]
    assert_rows_equal(
        ordering.top_k(df, ["name"], [F.desc("value")], 400), expected_top_k
    )
    expected_medians = [
        (name, statistics.median(value for value, n in items for _ in range(n)))
        for name, items in groups.items()
    ]
    assert_rows_equal(
        ordering.weighted_median(df, ["name"], "value", "n"), expected_medians
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
