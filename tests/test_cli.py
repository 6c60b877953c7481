"""Tests for the command-line interface."""

import pytest

from crawlgauge.cli import find_jobs, main
from tests.compare import assert_rows_equal
from tests.corpus import FIRST


def test_job_accepts_crawl_topic_and_parameter_flags(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    flags = f"--crawls {FIRST} --tlds org uk --url-terms x.example --set k=1".split()
    main(["top_topic_hosts", odd_dir, "--save", output_path, *flags])
    assert_rows_equal(
        spark.read.parquet(output_path), [(FIRST, "x.example.uk", 1, 2, 2 / 3)]
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert find_jobs().keys() <= set(capsys.readouterr().out.split())


def test_streaming_job_requires_inbox_flag(capsys):
    with pytest.raises(SystemExit):
        main(["follow_topic_counts", "tables"])
    assert "needs --inbox" in capsys.readouterr().err
