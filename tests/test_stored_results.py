"""Tests for persisted job output, including reruns, interruptions and late-arriving data."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crawlgauge import Topic
from crawlgauge.plans import datasets
from crawlgauge.plans.emotions.labelling import emotion_report
from crawlgauge.plans.index.counts import topic_counts
from crawlgauge.plans.index.exploration import explore_index, validate_index
from crawlgauge.plans.keywords.importance import cloud_weights, export_top_keywords
from crawlgauge.plans.links.ranking import pagerank
from crawlgauge.plans.scores.pt import stored_pt_score
from crawlgauge.plans.study import Study
from crawlgauge.plans.text.frequency import word_frequency
from crawlgauge.plans.upkeep import backfill
from crawlgauge.plans.upkeep.analysis import analyze_crawls
from crawlgauge.plans.upkeep.history import PageHistory, merge_page_history
from crawlgauge.sources.batch_table import BatchTable, latest_by, sum_by
from crawlgauge.sources.results import ResultStore
from crawlgauge.sources.tables import (
    CrawlTables,
    SchemaMismatchError,
    write_partitioned_index,
)
from tests.compare import assert_rows_equal, read_report, tuples
from tests.corpus import (
    CRAWLS,
    EMPTY,
    FIRST,
    LAST,
    SECOND,
    START,
    Corpus,
    file_path,
    news_url,
)

A, B, LOST = (news_url(name) for name in ("a", "b", "lost"))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus = Corpus()
    corpus.page(A, "Masks covid", [B, "/"], copies=2)
    corpus.page(B, "Grief coronavirus", [A])
    corpus.capture(LOST, url_host_name=None, warc_record_length=0)
    corpus.page(A, "covid", [], SECOND)
    corpus.page(B, "Schools", [], LAST)
    return corpus.write(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def store(spark, tmp_path):
    return ResultStore(spark, str(tmp_path))


def get_part_file_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in Path(directory).rglob("part-*")}


def read_json_output(directory):
    (file,) = get_part_file_mtimes(directory)
    return json.loads(file.read_text())


@pytest.mark.parametrize(
    "dataset", [datasets.TOP_KEYWORDS_CSV, datasets.TOP_KEYWORDS_JSON]
)
def test_exports_round_trip_special_values_and_clear_empty_partitions(
    spark, store, dataset
):
    retained = [
        ("007", "null", 0.1 + 0.2, ' a,"b"\\"\n\\ é '),
        ("007", "#x", 1e-12, "\r\n"),
    ]
    df = spark.createDataFrame([*retained, ("a/b: c%", "x", 0.0, "y")], dataset.schema)
    store.replace(dataset, df, None)
    assert_rows_equal(store.read(dataset), df)
    store.replace(dataset, df.limit(0), ["a/b: c%"])
    assert_rows_equal(store.read(dataset), retained)


def test_explore_index_writes_partitioned_index_and_reports_matches(
    spark, data_dir, store
):
    assert explore_index(spark, data_dir, output_dir=store.root).count() == 6
    assert get_part_file_mtimes(store.path(f"index/crawl={FIRST}/subset=warc"))
    options = {
        "index_dir": store.path("index"),
        "crawls": [SECOND],
        "output_dir": store.root,
    }
    assert explore_index(spark, "unused", **options).count() == 1
    assert read_report(store.root, "index_matches") == [{"n_matches": 1}]
    assert [row["url"] for row in read_report(store.root, "index_preview")] == [A]


def test_reports_count_all_matches_and_preview_ten(spark, tmp_path_factory, store):
    corpus = Corpus()
    urls = [news_url(f"page-{page_id}") for page_id in range(40)]
    for url in urls:
        corpus.capture(url, copies=500 if url == urls[0] else 1)
    input_dir = corpus.write(tmp_path_factory.mktemp("crowded"))

    explore_index(spark, input_dir, output_dir=store.root)
    assert read_report(store.root, "index_matches") == [{"n_matches": 539}]
    assert len(read_report(store.root, "index_preview")) == 10

    counts_df = topic_counts(spark, input_dir, crawls=[FIRST], output_dir=store.root)
    assert_rows_equal(counts_df, [(FIRST, "2020-10", 539)])
    examples = {row["url"] for row in read_report(store.root, "topic_examples")}
    assert len(examples) == 10 and examples <= set(urls)


@pytest.mark.parametrize("crawls", [[EMPTY], []])
def test_explore_index_reports_zero_matches_without_captures(
    spark, data_dir, store, crawls
):
    assert explore_index(
        spark, data_dir, crawls=crawls, output_dir=store.root
    ).isEmpty()
    assert read_report(store.root, "index_matches") == [{"n_matches": 0}]


def test_topic_counts_filters_by_crawls_and_terms(spark, data_dir, store):
    options = {"crawls": [FIRST, EMPTY], "topic": Topic(url_terms=["COVID-A"])}
    counts_df = topic_counts(spark, data_dir, output_dir=store.root, **options)
    assert_rows_equal(counts_df, [(FIRST, "2020-10", 2), (EMPTY, "2020-24", 0)])
    assert read_report(store.root, "topic_examples") == [{"crawl": FIRST, "url": A}]


def test_validation_quarantines_rows_and_rejects_schema_mismatch(
    spark, data_dir, store
):
    validate_index(spark, data_dir, output_dir=store.root)
    invalid_df = store.read(datasets.INDEX_QUARANTINE).select("url", "rules", "n_rows")
    assert_rows_equal(
        invalid_df, [(A, ["copy"], 2), (LOST, ["missing_host", "bad_locator"], 1)]
    )
    index_df = (
        CrawlTables(spark, data_dir)
        .index.drop("subset")
        .withColumn("fetch_status", F.lit(""))
    )
    index_df.write.parquet(store.path("crawl_index.parquet"))
    with pytest.raises(
        SchemaMismatchError, match="fetch_status should be int.*subset.*missing"
    ):
        validate_index(spark, store.root)


def test_jobs_share_results_through_output_dir(spark, data_dir, store):
    word_frequency(spark, data_dir, crawls=[FIRST], output_dir=store.root)
    pagerank(spark, data_dir, crawls=[FIRST], iterations=2, output_dir=store.root)
    scores_df = stored_pt_score(spark, store.root, rank_bounds=(0, 2))
    assert_rows_equal(scores_df, [(FIRST, A, 1.0), (FIRST, A, 1.0), (FIRST, B, 1.0)])
    assert_rows_equal(
        store.read(datasets.RANKED_EDGES), [(FIRST, A, B, 1.0), (FIRST, B, A, 1.0)]
    )
    assert all(
        file.name.endswith(".snappy.parquet")
        for file in get_part_file_mtimes(store.root)
    )
    assert read_report(store.root, "pagerank_links") == [{"crawl": FIRST, "n_links": 5}]
    for job, kind in (("word_frequency", "wet"), ("pagerank", "wat")):
        counts = {"crawl": FIRST, "n_topic_rows": 4, "n_dropped": 1}
        assert read_report(store.root, f"{job}_pages") == [counts]
        dropped_row = (FIRST, LOST, file_path(FIRST, kind), "no_record", 1)
        assert_rows_equal(store.read(datasets.dropped_pages(job)), [dropped_row])


def test_keyword_maps_are_partitioned_by_crawl(spark, data_dir, store):
    cloud_weights(spark, data_dir, output_dir=store.root)
    export_top_keywords(spark, data_dir, k=1, output_dir=store.root)
    cloud = read_json_output(store.path(f"word_clouds/crawl={FIRST}"))
    assert cloud == {"weights": {"masks": 2, "grief": 0.5}}
    assert read_json_output(store.path(f"top_keywords/urls/crawl={FIRST}")) == {
        "urls": {"masks": A}
    }


def test_emotion_report_writes_negative_pages(spark, data_dir, store):
    emotion_report(spark, data_dir, topic=Topic(), output_dir=store.root)
    expected = [(FIRST, B, "Grief coronavirus", "sadness")]
    assert_rows_equal(store.read(datasets.NEGATIVE_PAGES), expected)


def test_rerun_overwrites_only_selected_crawls(spark, data_dir, store):
    def rerun(run_id, **options):
        options |= {"run": run_id, "output_dir": store.root}
        return backfill.rerun_word_frequency(spark, data_dir, **options)

    rerun(1)
    page_b_topic = Topic(url_terms=["covid-b"], text_terms=["covid"])
    stored_df = rerun(2, crawls=[FIRST, SECOND], topic=page_b_topic)
    assert_rows_equal(stored_df, [(FIRST, B, 0.0, 2), (LAST, B, 0.0, 1)])


def test_full_run_preserves_crawls_missing_from_index(spark, data_dir, store):
    existing_rows = [(EMPTY, "u", 1.0), (FIRST, "u", 1.0)]
    existing_df = spark.createDataFrame(existing_rows, datasets.WORD_FREQUENCY.schema)
    store.replace(datasets.WORD_FREQUENCY, existing_df, None)
    result = word_frequency(
        spark, data_dir, topic=Topic(tlds=[]), output_dir=store.root
    )
    assert_rows_equal(result, existing_rows[:1])


def test_interrupted_backfill_resumes_without_reprocessing(spark, data_dir, store):
    def fail_after_first_step(step):
        if FIRST in step.crawls:
            return backfill.frequency_rows(step)
        partial_df = spark.createDataFrame(
            [(EMPTY, "u", 9.0)], datasets.WORD_FREQUENCY.schema
        )
        store.replace(datasets.WORD_FREQUENCY, partial_df, [])
        raise InterruptedError

    study = Study(spark, data_dir, output_dir=store.root)
    with pytest.raises(InterruptedError):
        backfill.backfill(
            study, datasets.WORD_FREQUENCY, fail_after_first_step, crawls_per_step=2
        )
    completed_partition = store.path(f"news_word_frequency/crawl={FIRST}")
    mtimes_before = get_part_file_mtimes(completed_partition)
    expected = [
        (FIRST, 1, 3, 1.5),
        (SECOND, 1, 1, 1.0),
        (EMPTY, 2, 0, 0.0),
        (LAST, 2, 1, 0.0),
    ]
    for _ in range(2):
        result = backfill.backfill_word_frequency(
            spark, data_dir, output_dir=store.root
        )
        assert_rows_equal(result, expected)
    assert get_part_file_mtimes(completed_partition) == mtimes_before


@pytest.mark.parametrize(
    "damaged", ["index/crawl={}/subset=warc", "wet_records.parquet/crawl={}"]
)
def test_analysis_continues_after_corrupt_crawl(spark, data_dir, store, damaged):
    tables = CrawlTables(spark, data_dir)
    input_dirs = {"index_dir": store.path("index"), "records_dir": store.root}
    write_partitioned_index(tables.index, input_dirs["index_dir"])
    store.replace(datasets.WET_RECORDS, tables.read("wet_records"), None)
    # Simulate corruption by adding a non-Parquet file to one crawl's partition.
    Path(store.root, damaged.format(SECOND), "broken.parquet").write_bytes(
        b"not Parquet at all"
    )
    result = analyze_crawls(spark, data_dir, output_dir=store.root, **input_dirs)
    expected = [
        (FIRST, "masks", 1, 0.5),
        (FIRST, "grief", 1, 0.5),
        (LAST, "schools", 1, 0.0),
    ]
    assert_rows_equal(result, expected)
    status = {row["crawl"]: row for row in read_report(store.root, "analysis_status")}
    assert [status[crawl]["status"] == "failed" for crawl in CRAWLS] == [
        False,
        True,
        False,
        False,
    ]
    assert "broken.parquet" in status[SECOND]["error"]


def test_page_history_is_idempotent_and_recovers_from_failure(
    spark, data_dir, store, monkeypatch
):
    def merge_crawls(*crawls):
        return merge_page_history(spark, data_dir, crawls=crawls, output_dir=store.root)

    initial_rows = tuples(merge_crawls(SECOND, LAST))
    original_commit = BatchTable.commit

    def fail_pages_commit(table, batch_id, df):
        failing_df = df.withColumn("url", F.raise_error("stop").cast("string"))
        original_commit(table, batch_id, failing_df if table.merge else df)

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(BatchTable, "commit", fail_pages_commit)
        merge_crawls(FIRST)
    assert_rows_equal(
        PageHistory(spark, store.path("page_history")).read(), initial_rows
    )
    expected = [
        (A, FIRST, SECOND, 2, 2, START, file_path(SECOND)),
        (B, FIRST, LAST, 2, 2, START, file_path(LAST)),
        (LOST, FIRST, FIRST, 1, 1, START, file_path(FIRST)),
    ]
    assert_rows_equal(merge_crawls(SECOND, LAST), expected)


@pytest.mark.parametrize(
    ("merge", "expected"),
    [(latest_by("key"), [("a", 3), ("b", 0)]), (sum_by("key"), [("a", 6), ("b", 0)])],
)
def test_batch_commit_is_idempotent_across_snapshots(spark, tmp_path, merge, expected):
    table = BatchTable(
        spark, str(tmp_path), "key string, n bigint", merge, snapshot_every=2
    )
    assert table.read().isEmpty()
    for batch in (0, 1, 1, 2, 3, 3):
        table.commit(
            batch,
            spark.createDataFrame([("a" if batch else "b", batch)], table.columns),
        )
    assert_rows_equal(table.read(), expected)
    assert [path.name[-9:] for path in tmp_path.glob("*2-*")] == ["-snapshot"]
