"""Tests for archive reading, using known corrupt files and a brute-force reference reader."""

import gzip
import hashlib
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlgauge.operators import fetch, skew
from crawlgauge.plans.archives import analyses, inventory, unpacking
from crawlgauge.plans.datasets import dropped_pages
from crawlgauge.plans.definitions import load_query
from crawlgauge.plans.study import Study
from crawlgauge.plans.text.frequency import word_frequency
from crawlgauge.sources import archives, warc
from crawlgauge.sources.results import ResultStore
from crawlgauge.sources.tables import CrawlTables
from tests import plain
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.corpus import (
    FIRST,
    SECOND,
    Corpus,
    file_path,
    news_url,
    compress_records,
    make_warc_record,
    write_table,
)

VALID_RECORD = make_warc_record("é".encode(), "u")

# Synthetic files as (content, number of valid records before the corruption, damage reason).
ARCHIVE_CASES = {
    "sound": (
        compress_records(
            VALID_RECORD,
            make_warc_record(b"\r\n\r\n" + VALID_RECORD),
            make_warc_record(b""),
        ),
        3,
        None,
    ),
    "loose headers": (
        compress_records(b"WARC/1.1\r\ncontent-length:  01 \r\n\r\nx\r\n\r\n"),
        1,
        None,
    ),
    "empty": (b"", 0, "empty"),
    "plain": (VALID_RECORD, 0, "not_gzip"),
    "cut": (compress_records(VALID_RECORD, VALID_RECORD)[:-1], 1, "cut_off"),
    "padded": (compress_records(VALID_RECORD) + bytes(9), 1, "not_gzip"),
    "checksum": (
        compress_records(VALID_RECORD, VALID_RECORD)[:-8]
        + bytes(8)
        + compress_records(VALID_RECORD),
        1,
        "bad_checksum",
    ),
    "two in one": (
        compress_records(VALID_RECORD, VALID_RECORD + VALID_RECORD),
        1,
        "bad_length",
    ),
    "no length": (
        compress_records(b"WARC/1.0\r\nA: b\r\n\r\n\r\n\r\n"),
        0,
        "bad_length",
    ),
    "no ending": (compress_records(VALID_RECORD[:-2]), 0, "bad_length"),
    "no version": (compress_records(VALID_RECORD[1:]), 0, "bad_header"),
    "no colon": (
        compress_records(VALID_RECORD.replace(b"Type:", b"Type")),
        0,
        "bad_header",
    ),
}


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_files(directory, contents):
    for path, content in contents.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
    return str(directory)


def digest(payload):
    return len(payload), hashlib.md5(payload).hexdigest()


def test_read_records_stops_at_first_corrupt_record(spark):
    files_df = spark.createDataFrame(
        [(name, case[0]) for name, case in ARCHIVE_CASES.items()], ["path", "content"]
    )
    expected = [
        (name, i, None)
        for name, (_, n_valid, _) in ARCHIVE_CASES.items()
        for i in range(n_valid)
    ]
    expected += [
        (name, n_valid, damage)
        for name, (_, n_valid, damage) in ARCHIVE_CASES.items()
        if damage
    ]
    assert_rows_equal(
        archives.read_records(files_df).select("path", "ordinal", "damage"), expected
    )


def test_archive_dir_returns_headers_payloads_and_damage_reasons(spark, tmp_path):
    contents = {
        "a/b/c/d/e/f/deep %20.gz": compress_records(VALID_RECORD),
        "empty.gz": b"",
        "notes.txt": b"x",
    }
    archive_dir = write_files(tmp_path / "a folder", contents)
    records_df = inventory.archive_records(
        spark, "unused", archive_dir=archive_dir, details=True
    )
    nested, empty = records_df.orderBy("path").collect()
    assert (nested.path, nested.payload) == ("a/b/c/d/e/f/deep %20.gz", "é".encode())
    headers = {"warc-type": "conversion", "warc-target-uri": "u", "content-length": "2"}
    assert nested.headers == headers
    assert (empty.path, empty.damaged, empty.damage) == ("empty.gz", True, "empty")


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_lines_split_on_crlf_lf_or_cr_across_gzip_members(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(warc, "BLOCK_BYTES", block_bytes)
    contents = {
        "mixed": compress_records(
            b"a\r", b"\nb\r", b"\r\n\n", b"c", b"c\xff\n\xe2\nrest"
        ),
        "nothing": gzip.compress(b""),
        "empty": b"",
        "cut": compress_records(b"a\nb", b"c\nd", b"lost\n")[:-1],
    }
    files_df = spark.createDataFrame(list(contents.items()), ["path", "content"])
    expected_counts = [
        ("mixed", 7, None),
        ("nothing", 0, None),
        ("empty", 0, None),
        ("cut", None, "cut_off"),
    ]
    assert_rows_equal(archives.count_lines(files_df), expected_counts)
    lines = {
        "mixed": ["a", "b", "", "", "cc\ufffd", "\ufffd", "rest"],
        "cut": ["a", "bc", "d"],
    }
    expected = [
        (path, *line, None)
        for path in lines
        for line in enumerate(lines[path], start=1)
    ]
    assert_rows_equal(
        archives.read_lines(files_df), [*expected, ("cut", 4, None, "cut_off")]
    )


def test_sample_records_and_lines_match_brute_force(spark, sample_dir):
    expected_records = []
    expected_counts = []
    expected_lines = []
    for file in read_table_rows(sample_dir, "archive_files"):
        path, (valid_records, damaged) = file["path"], plain.unpack(file["content"])
        for ordinal, (headers, payload) in enumerate(valid_records):
            header_values = (
                headers.get(name)
                for name in ("warc-type", "warc-target-uri", "content-type")
            )
            expected_records.append(
                (path, ordinal, *header_values, *digest(payload), False)
            )
        expected_records += [(path, len(valid_records), *[None] * 5, True)] * damaged
        members, is_corrupt = plain.gzip_members(file["content"])
        raw_lines = b"".join(members).splitlines()
        expected_counts.append((path, None if is_corrupt else len(raw_lines)))
        decoded_lines = [line.decode(errors="ignore") for line in raw_lines] + [
            None
        ] * is_corrupt
        expected_lines += [(path, *line) for line in enumerate(decoded_lines, start=1)]
    assert_rows_equal(inventory.archive_records(spark, sample_dir), expected_records)
    assert_rows_equal(inventory.archive_line_counts(spark, sample_dir), expected_counts)
    cleaned_line = F.replace("line", F.lit("\ufffd"))
    lines_df = inventory.archive_lines(spark, sample_dir).select(
        "path", "line_number", cleaned_line
    )
    assert_rows_equal(lines_df, expected_lines)


@pytest.mark.parametrize("in_folder", [False, True])
def test_fetch_response_requires_exact_byte_range(
    spark, tmp_path, monkeypatch, in_folder
):
    monkeypatch.setattr(fetch, "SLICES_PER_READ", 2)
    monkeypatch.setattr(fetch, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(fetch, "FILE_BLOCK_BYTES", 1 << 20)
    url = news_url("a")
    response, request = (
        compress_records(make_warc_record(b"HTTP", url, warc_type))
        for warc_type in ("response", "request")
    )
    response_size = len(response)
    # Prepend synthetic corrupt bytes to the records.
    content = b"junk" + response * 5 + request
    slices = {
        (4, response_size, url): True,
        (4 + response_size, response_size, news_url("other")): False,
        (4 + 2 * response_size, response_size - 1, url): False,
        (4 + 3 * response_size, 2 * response_size, url): False,
        (4 + 4 * response_size, 2**31 - 1, url): False,
        (4 + 5 * response_size, len(request), url): False,
        (-1, response_size, url): False,
        (0, 0, url): False,
    }
    corpus = Corpus()
    for offset, length, target_url in slices:
        corpus.capture(
            target_url, copies=2, warc_record_offset=offset, warc_record_length=length
        )
    corpus.capture(url, file=1)
    corpus.archive(file_path(FIRST), content)
    archive_dir = (
        write_files(tmp_path / "files", {file_path(FIRST): content})
        if in_folder
        else None
    )
    responses_df = inventory.fetch_warc_responses(
        spark, corpus.write(tmp_path), archive_dir=archive_dir, details=True
    )
    payloads = {True: (*digest(b"HTTP"), b"HTTP"), False: (None, None, None)}
    expected = [
        (file_path(FIRST), offset, target_url, is_match, *payloads[is_match])
        for (offset, _, target_url), is_match in slices.items()
    ]
    assert_rows_equal(responses_df, expected)


@pytest.mark.parametrize("max_broadcast", [0, 1 << 30])
def test_sample_responses_match_brute_force(
    spark, sample_dir, monkeypatch, max_broadcast
):
    monkeypatch.setattr(fetch, "MAX_BROADCAST_BYTES", max_broadcast)
    monkeypatch.setattr(fetch, "FILE_BLOCK_BYTES", 300)
    files = {
        file["path"]: file["content"]
        for file in read_table_rows(sample_dir, "archive_files")
    }
    expected = set()
    for row in read_table_rows(sample_dir, "crawl_index"):
        path = row["warc_filename"]
        offset = row["warc_record_offset"]
        length = row["warc_record_length"]
        if (row["subset"], row["url_host_tld"]) == ("warc", "uk") and path in files:
            record_bytes = files[path][offset : offset + length]
            records, damaged = plain.unpack(record_bytes)
            record_keys = [
                (h["warc-type"], h.get("warc-target-uri")) for h, _ in records
            ]
            is_match = (
                len(record_bytes) == length
                and not damaged
                and record_keys == [("response", row["url"])]
            )
            payload_digest = digest(records[0][1]) if is_match else (None, None)
            expected.add((path, offset, row["url"], is_match, *payload_digest))
    assert_rows_equal(inventory.fetch_warc_responses(spark, sample_dir), expected)


def unpack_tables(data_dir: str, output_dir: Path) -> str:
    """Copy the input tables, rebuilding the WET and WAT record tables from the archive files."""
    for name in ("crawl_index", "stop_words", "emotion_lexicon"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    rows = [
        dict(
            file,
            ordinal=ordinal,
            target_uri=headers.get("warc-target-uri"),
            payload=payload,
        )
        for file in read_table_rows(data_dir, "archive_files")
        for ordinal, (headers, payload) in enumerate(plain.unpack(file["content"])[0])
    ]
    write_table("wet_records", rows, output_dir / "wet_records.parquet")
    for row in rows:
        text = row["payload"].decode(errors="ignore")
        row["payload"] = text if text.encode() == row["payload"] else "not JSON"
    write_table("wat_records", rows, output_dir / "wat_records.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "name", ["word_frequency", "page_keywords", "pagerank", "negative_pages"]
)
def test_archive_jobs_match_sql_definition(spark, sample_dir, tmp_path, name):
    result_df = getattr(analyses, f"archive_{name}")(spark, sample_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, load_query(name), unpack_tables(sample_dir, tmp_path))


@pytest.mark.parametrize("in_folder", [False, True])
def test_missing_and_damaged_files_are_reported(spark, tmp_path, in_folder):
    valid_url, truncated_url, no_file_url, no_record_url = (
        news_url(name) for name in ("early", "late", "lost", "absent")
    )
    truncated_path, missing_path, valid_path, unreferenced_path = (
        file_path(FIRST, "wet", i) for i in range(4)
    )
    contents = {
        truncated_path: compress_records(
            make_warc_record(b"covid news", valid_url),
            make_warc_record(b"covid", truncated_url),
        )[:-3],
        valid_path: compress_records(VALID_RECORD),
        unreferenced_path: b"made-up damage in a file that no page names",
    }
    corpus = Corpus()
    for url, file_index in (
        (valid_url, 0),
        (truncated_url, 0),
        (no_file_url, 1),
        (no_record_url, 2),
    ):
        corpus.capture(url, file=file_index)
    for path, content in contents.items():
        corpus.archive(path, content)
    store = ResultStore(spark, str(tmp_path / "out"))
    archive_dir = write_files(tmp_path / "files", contents) if in_folder else None
    result_df = analyses.archive_word_frequency(
        spark, corpus.write(tmp_path), archive_dir=archive_dir, output_dir=store.root
    )
    assert_rows_equal(result_df, [(FIRST, valid_url, 0.5)])
    dropped_df = store.read(dropped_pages("word_frequency")).select("url", "reason")
    assert_rows_equal(
        dropped_df,
        [
            (truncated_url, "damaged_file"),
            (no_file_url, "no_file"),
            (no_record_url, "no_record"),
        ],
    )
    files_df = spark.read.parquet(store.path("reports/word_frequency_files/*"))
    assert_rows_equal(
        files_df, [(truncated_path, "cut_off"), (missing_path, "missing")]
    )


def test_strict_mode_raises_on_missing_file(spark, odd_dir):
    with pytest.raises(OSError, match="part-7.warc.wet.gz: missing"):
        word_frequency(spark, odd_dir, strict=True)


@pytest.mark.parametrize("in_folder", [False, True])
def test_unpack_archives_writes_all_valid_records(
    spark, sample_dir, tmp_path, in_folder
):
    files = read_table_rows(sample_dir, "archive_files")
    contents = {file["path"]: file["content"] for file in files}
    archive_dir = write_files(tmp_path / "files", contents) if in_folder else None
    options = {"archive_dir": archive_dir, "output_dir": str(tmp_path)}
    summary = unpacking.unpack_archives(spark, sample_dir, **options).collect()
    for kind in ("wet", "wat"):
        parsed_files = [
            (f, *plain.unpack(f["content"])) for f in files if f".{kind}." in f["path"]
        ]
        expected = [
            (file["crawl"], file["path"], ordinal, headers["warc-date"], payload)
            for file, records, _ in parsed_files
            for ordinal, (headers, payload) in enumerate(records)
        ]
        stored_df = CrawlTables(spark, str(tmp_path)).read(f"{kind}_records")
        date = F.date_format("warc_date", "yyyy-MM-dd'T'HH:mm:ssX")
        payload = F.col("payload").cast("binary")
        assert_rows_equal(
            stored_df.select("crawl", "path", "ordinal", date, payload), expected
        )
        totals = [
            sum(column)
            for column in zip(*(row[2:] for row in summary if row.kind == kind))
        ]
        assert totals == [
            len(parsed_files),
            sum(damaged for *_, damaged in parsed_files),
            len(expected),
        ]


def test_unpacked_tables_are_readable_downstream_and_overwritten_on_rerun(
    spark, tmp_path
):
    url = news_url("a")
    output_dir = str(tmp_path / "out")
    for run_index, (content, expected) in enumerate(
        [
            (
                compress_records(make_warc_record(b"covid news", url)),
                [(FIRST, url, 0.5)],
            ),
            (b"made-up damage", []),
        ]
    ):
        corpus = Corpus()
        corpus.capture(url)
        corpus.archive(file_path(FIRST, "wet"), content)
        data_dir = corpus.write(tmp_path / str(run_index))
        (summary,) = unpacking.unpack_archives(
            spark, data_dir, output_dir=output_dir
        ).collect()
        stored_df = CrawlTables(spark, output_dir).read("wet_records")
        assert summary.n_records == stored_df.count() == len(expected)
        assert_rows_equal(
            word_frequency(spark, data_dir, records_dir=output_dir), expected
        )


@pytest.mark.parametrize("max_keys", [0, 100])
def test_only_referenced_files_are_unpacked_and_measured(
    spark, tmp_path, monkeypatch, max_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_keys)
    corpus, url = Corpus(), news_url("a")
    for file_index in range(3):
        corpus.archive(
            file_path(FIRST, "wet", file_index),
            compress_records(make_warc_record(b"covid", url)),
        )
    for file_index in (0, 2):
        corpus.capture(url, file=file_index)
    study = Study(spark, corpus.write(tmp_path), packed=True)
    metrics_df = study.wet.read(
        lambda df: fetch.measure_texts(df, value=study.frequency)
    )
    assert_rows_equal(
        metrics_df, [(file_path(FIRST, "wet", n), url, 0, True, 1.0) for n in (0, 2)]
    )


def test_list_archive_folder_filters_by_crawl(spark, tmp_path):
    archive_dir = write_files(
        tmp_path, {file_path(crawl): b"" for crawl in (FIRST, SECOND)}
    )
    files_df = archives.list_archive_folder(spark, archive_dir, [SECOND])
    assert_rows_equal(files_df.select("path"), [(file_path(SECOND),)])
