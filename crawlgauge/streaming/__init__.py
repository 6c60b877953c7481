"""Streaming jobs that incrementally update output tables as input arrives.

Call them like the batch jobs, with a :class:`crawlgauge.streaming.feed.Feed` as ``feed``.
Rerunning a job with the same ``output_dir`` resumes it: Spark's checkpoint tracks processed input
and batch commits are idempotent, which gives exactly-once results.

Crawl data can arrive months late and must still be counted, so no job uses a watermark.
"""
