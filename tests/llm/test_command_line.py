"""Test running a job through the CLI."""

import pyarrow.parquet as pq

from crawlgauge.llm.__main__ import main
from tests.llm.samples import read_table_rows


def test_job_writes_parquet_output(spark, sample_dir, tmp_path):
    main(["chat_transcripts", sample_dir, str(tmp_path / "out")])
    output_by_id = {
        row["conv_id"]: row for row in pq.read_table(tmp_path / "out").to_pylist()
    }
    turns = read_table_rows(sample_dir, "conversations")
    assert all(
        turn["text"] in output_by_id[turn["conv_id"]]["formatted"] for turn in turns
    )
