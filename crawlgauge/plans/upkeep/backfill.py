"""Resumable backfills of word frequencies across many crawls."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.operators.skew import repeat_rows
from crawlgauge.plans.datasets import WORD_FREQUENCY
from crawlgauge.plans.study import Study
from crawlgauge.sources.batch_table import BatchTable
from crawlgauge.sources.results import Dataset
from crawlgauge.sources.tables import collect_small, create_values_df

CRAWLS_PER_STEP = 10

FREQUENCY_RUNS = Dataset("word_frequency_runs", f"{WORD_FREQUENCY.columns}, run int")


def backfill_word_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    crawls_per_step: int = CRAWLS_PER_STEP,
    **options,
) -> DataFrame:
    """Backfill word frequencies for crawls not yet completed in the output directory.

    Returns one row per crawl with the run that completed it and the count and sum of its values.
    """
    study = Study(spark, data_dir, **options)
    completed_df = backfill(study, WORD_FREQUENCY, frequency_rows, crawls_per_step)
    totals_df = (
        study.store.read(WORD_FREQUENCY, study.tables.studied_crawls)
        .groupBy("crawl")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("word_frequency").alias("total_frequency"),
        )
    )
    return completed_df.join(totals_df, "crawl", "left").fillna(0)


def rerun_word_frequency(
    spark: SparkSession, data_dir: str, *, run: int, **options
) -> DataFrame:
    """Write word frequencies tagged with a ``run`` number, overwriting only the selected crawls.

    A selected crawl that produces no rows is cleared. Returns the stored rows for all crawls.
    """
    study = Study(spark, data_dir, **options)
    study.publish(FREQUENCY_RUNS, frequency_rows(study).withColumn("run", F.lit(run)))
    return study.store.read(FREQUENCY_RUNS)


def frequency_rows(study: Study) -> DataFrame:
    """Return the word frequency for each topic row in the study."""
    return repeat_rows(study.frequencies())


def backfill(
    study: Study,
    dataset: Dataset,
    compute: Callable[[Study], DataFrame],
    crawls_per_step: int = CRAWLS_PER_STEP,
) -> DataFrame:
    """Write the output of ``compute`` for pending crawls in batches, oldest first.

    Crawls are recorded in a progress table only after their rows are written, so a restart skips
    completed crawls and overwrites partial output from an interrupted batch. Returns
    ``(crawl, finished_in_run)`` from the progress table for the study's crawls.
    """
    crawls = study.tables.studied_crawls
    progress_path = study.store.path(f"finished_crawls/{dataset.name}")
    progress_table = BatchTable(
        study.spark, progress_path, "crawl string, finished_in_run int"
    )
    completed = dict(
        collect_small(progress_table.read(), "the ledger of finished crawls")
    )
    run = max(completed.values(), default=0) + 1
    pending = [crawl for crawl in crawls if crawl not in completed]
    for start in range(0, len(pending), crawls_per_step):
        batch_study = replace(study, crawls=pending[start : start + crawls_per_step])
        batch_study.publish(dataset, compute(batch_study))
        crawls_df = create_values_df(study.spark, "crawl", batch_study.crawls)
        progress_table.commit(
            progress_table.last_batch + 1,
            crawls_df.withColumn("finished_in_run", F.lit(run)),
        )
    return progress_table.read().filter(F.col("crawl").isin(crawls))
