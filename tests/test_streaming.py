"""Tests for streaming jobs: late-arriving data, deduplication and mid-batch crash recovery."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from crawlgauge.sources.batch_table import BatchTable
from crawlgauge.sources.schemas import SCHEMAS
from crawlgauge.streaming import annotations, archives, index, records
from crawlgauge.streaming.feed import Feed
from tests.compare import assert_rows_equal
from tests.corpus import (
    FIRST,
    SECOND,
    START,
    Corpus,
    link_entries,
    file_path,
    news_url,
    compress_records,
    make_warc_record,
    wat_json,
    write_table,
)

A, B, C = (news_url(name) for name in "abc")


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Run a job on two batches, crashing between its first write and Spark's checkpoint commit."""

    def run_with_restart(job, corpus, table_name, first_batch, second_batch):
        source = Feed(str(tmp_path / "inbox"), files_per_batch=1)
        options = {"feed": source, "output_dir": str(tmp_path)}
        data_dir = corpus.write(tmp_path / "tables")
        original_commit = BatchTable.commit

        def commit_then_fail(*args):
            original_commit(*args)
            raise InterruptedError("killed")

        write_table(table_name, first_batch, tmp_path / "inbox/1.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(BatchTable, "commit", commit_then_fail)
            job(spark, data_dir, **options)
        write_table(table_name, second_batch, tmp_path / "inbox/2.parquet")
        return job(spark, data_dir, **options)

    return run_with_restart


def read_side_table(spark, output_dir, table_name, *columns):
    return spark.read.parquet(f"{output_dir}/live/*/{table_name}/*").select(*columns)


def test_topic_counts(follow):
    corpus = Corpus()
    next_day = START + timedelta(days=1)
    a = corpus.capture(A, fetch_time=next_day)
    b = corpus.capture(B)
    robots_txt = corpus.capture(C, SECOND, subset="robotstxt")
    result = follow(
        index.follow_topic_counts, corpus, "crawl_index", [a, robots_txt], [b, b]
    )
    assert_rows_equal(result, [(FIRST, 3, 3, next_day), (SECOND, 1, 0, None)])


def test_job_runs_continuously_on_custom_stream_and_preserves_session_conf(
    spark, tmp_path
):
    corpus = Corpus()
    input_dir = tmp_path / "inbox"
    original_conf = spark.conf.getAll
    write_table(
        "crawl_index",
        [corpus.capture(A), corpus.capture(A, SECOND)],
        input_dir / "1.parquet",
    )
    stream_df = spark.readStream.schema(SCHEMAS["crawl_index"]).parquet(str(input_dir))
    source = Feed(stream_df, interval="100 milliseconds", state_partitions=2)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            index.follow_topic_counts, spark, "unused", feed=source, crawls=[FIRST]
        )
        while not spark.streams.active and not job.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_table("crawl_index", [corpus.capture(B)], tmp_path / "2.parquet")
                (input_dir / "2.parquet").hardlink_to(tmp_path / "2.parquet")
                # The first call may return on a directory listing started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert_rows_equal(job.result(), [(FIRST, 2, 2, START)])
    assert spark.conf.getAll == original_conf


def test_daily_captures(follow):
    corpus = Corpus()
    a = corpus.capture(A)
    late = corpus.capture(B, warc_record_length=2**31 - 1)
    newest = corpus.capture(C, fetch_time=START + timedelta(days=365))
    result = follow(
        index.follow_daily_captures, corpus, "crawl_index", [a, a, newest], [a, late]
    )
    assert_rows_equal(
        result, [(date(2020, 3, 2), 2, 2**31 + 99), (date(2021, 3, 2), 1, 100)]
    )


def test_deduplication_keeps_lowest_ordinal_regardless_of_arrival_order(
    spark, tmp_path, follow
):
    corpus = Corpus()
    for url in (A, B, C):
        corpus.capture(url, copies=2)
    # The byte 0xff simulates an invalid UTF-8 payload.
    lowest = [
        corpus.text(A, "covid"),
        corpus.text(B, b"\xff"),
        corpus.text(C, "covid news"),
    ]
    higher = [corpus.text(url, "none") for url in (A, B, C, news_url("unasked"))]
    first_batch = [*higher[:2], lowest[2]]
    second_batch = [*lowest[:2], *lowest[:2], *higher]
    result = follow(
        records.follow_word_frequency, corpus, "wet_records", first_batch, second_batch
    )
    warc_path = file_path(FIRST)
    assert_rows_equal(
        result, [(FIRST, A, warc_path, 0, 1.0), (FIRST, C, warc_path, 2, 0.5)]
    )
    assert_rows_equal(
        read_side_table(spark, tmp_path, "undecodable", "url", "payload"),
        [(B, b"\xff")],
    )


def test_inlink_counts(follow):
    corpus = Corpus()
    a = corpus.metadata(A, wat_json(A, {"Links": link_entries(C, "covid-c", A, B)}))
    b = corpus.metadata(B, wat_json(B, {"Links": link_entries(C)}))
    request = corpus.metadata(
        C, wat_json(C, {"Links": link_entries(B)}, kind="request")
    )
    truncated = corpus.metadata(C, b["payload"][:-1])
    result = follow(
        records.follow_inlink_counts,
        corpus,
        "wat_records",
        [a, truncated],
        [a, b, request],
    )
    assert_rows_equal(result, [(FIRST, B, 1), (FIRST, C, 2)])


def packed_corpus():
    corpus = Corpus()
    for url, file_index in ((A, 0), (B, 1), (C, 1)):
        corpus.capture(url, file=file_index, copies=2)
    valid = compress_records(
        make_warc_record(b"", kind="warcinfo"),
        make_warc_record(b"Masks covid", A),
        make_warc_record(b"x", A),
    )
    # Simulate corruption by truncating the last record.
    truncated = compress_records(
        make_warc_record(b"MASKS of a covid", B), make_warc_record(b"Lost", C)
    )[:-2]
    for i, content in enumerate((valid, truncated, b"")):
        corpus.archive(file_path(FIRST, "wet", i), content)
    files = corpus.rows["archive_files"]
    return corpus, "archive_files", files[:1], files[1:]


def test_archive_ingest(spark, tmp_path, follow):
    result = follow(archives.ingest_archives, *packed_corpus())
    file_stats = [(3, 1, 12, False), (1, 1, 16, True), (0, 0, 0, True)]
    expected = [
        (file_path(FIRST, "wet", i), FIRST, *stats)
        for i, stats in enumerate(file_stats)
    ]
    assert_rows_equal(result, expected)
    payloads = [(b"",), (b"Masks covid",), (b"x",), (b"MASKS of a covid",)]
    assert_rows_equal(read_side_table(spark, tmp_path, "records", "payload"), payloads)
    quarantine_df = read_side_table(spark, tmp_path, "quarantine", "damage")
    assert_rows_equal(quarantine_df, [("cut_off",), ("empty",)])


def test_keyword_importance(follow):
    result = follow(archives.follow_keyword_importance, *packed_corpus())
    assert_rows_equal(result, [(FIRST, "masks", 2, 0.75)])


def test_weekly_emotions(spark, tmp_path, follow):
    corpus = Corpus()
    fear = corpus.annotation(1, ["dread"], ["fear"])
    joy = corpus.annotation(2, ["glad"], ["joy"])
    late = corpus.annotation(3, [], ["anger"], START - timedelta(seconds=1))
    invalid_label = corpus.annotation(4, ["meh"], ["Fear"])
    batches = [fear, fear, joy], [fear, late, invalid_label]
    result = follow(
        annotations.follow_weekly_emotions, corpus, "emotion_annotations", *batches
    )
    week = date(2020, 3, 2)
    previous_week = date(2020, 2, 24)
    assert_rows_equal(
        result, [(week, "fear", 1), (week, "joy", 1), (previous_week, "anger", 1)]
    )
    negative_df = read_side_table(spark, tmp_path, "negative_items", "url", "text")
    assert_rows_equal(negative_df, [(news_url("1"), "dread"), (news_url("3"), None)])
