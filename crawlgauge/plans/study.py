"""Inputs, initial pipeline stages and output directory shared by all jobs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgauge.functions.text import term_frequency
from crawlgauge.functions.urls import sibling_path
from crawlgauge.operators import fetch, selection
from crawlgauge.operators.keywords import keyword_list, with_keyword
from crawlgauge.operators.skew import weighted_count, filter_by_keys, repeat_rows
from crawlgauge.plans.datasets import dropped_pages
from crawlgauge.plans.records import FileScope, RecordSource
from crawlgauge.session import run_concurrently
from crawlgauge.sources.archives import read_records
from crawlgauge.sources.results import Dataset, ResultStore
from crawlgauge.sources.tables import CrawlTables, collect_small
from crawlgauge.sources.workspace import new_temp_path, materialize
from crawlgauge.topic import UK_COVID_NEWS, Topic


@dataclass
class Study:
    """Configuration and shared stages for analysing one topic across a set of crawls.

    Attributes:
        data_dir: the directory containing the input tables.
        crawls: the crawls to process; defaults to all.
        topic: the pages to select and the terms to count.
        output_dir: the directory for results and reports; defaults to a new directory in the
            shared workspace.
        index_dir: an index partitioned by ``crawl=/subset=``, used instead of the index table.
        archive_dir: a directory of archive files, used instead of the archive table.
        records_dir: the directory containing the record tables; defaults to ``data_dir``.
        packed: read text and metadata from the archive files instead of the record tables.
        strict: fail if a required file is missing or corrupt, instead of dropping its pages.
        sample: a ``(fraction, seed)`` pair selecting a deterministic sample of the topic's URLs.
        language: use Spark's stop words for this language (``"english"``) instead of the table.
        keyword_words: the maximum words per keyword; above 1, phrases are also candidates.
        keyword_window: the co-occurrence window for keyword extraction, in tokens.
        phrases_only: exclude single words from the keyword candidates.
    """

    spark: SparkSession
    data_dir: str
    _: KW_ONLY
    crawls: Sequence[str] | None = None
    topic: Topic = UK_COVID_NEWS
    output_dir: str | None = None
    index_dir: str | None = None
    archive_dir: str | None = None
    records_dir: str | None = None
    packed: bool = False
    strict: bool = False
    sample: tuple[float, int] | None = None
    language: str | None = None
    keyword_words: int = 1
    keyword_window: int = 1
    phrases_only: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.crawls, str):
            raise TypeError("crawls must be a list of crawl names, not one string")
        self.output_dir = self.output_dir or new_temp_path(self.spark)

    def keep_pages(self) -> "Study":
        """Materialize the selected pages, so jobs that reuse them scan the index only once."""
        self.pages = self._stored_pages
        return self

    def narrow_pages(self, page_filter: Callable[[DataFrame], DataFrame]) -> "Study":
        """Restrict the study to a subset of its pages, so only their records are fetched."""
        self._stored_pages = materialize(page_filter(self._stored_pages))
        return self.keep_pages()

    @cached_property
    def tables(self) -> CrawlTables:
        """The input tables."""
        input_dirs = (self.index_dir, self.archive_dir, self.records_dir)
        return CrawlTables(self.spark, self.data_dir, self.crawls, *input_dirs)

    @cached_property
    def store(self) -> ResultStore:
        """The result store for the output directory."""
        return ResultStore(self.spark, self.output_dir)

    @cached_property
    def rows(self) -> DataFrame:
        """The topic's index rows, including duplicates."""
        topic_rows = selection.topic_rows(self.tables.index, self.topic)
        return topic_rows.filter(self._in_sample(F.col("url")))

    @cached_property
    def pages(self) -> DataFrame:
        """The topic's distinct pages, each with its index row count in ``n_rows``."""
        prunes_files = self.packed or self.crawls is not None
        return (
            self._stored_pages if prunes_files else selection.distinct_pages(self.rows)
        )

    @property
    def may_want_record(self) -> Column:
        """Whether a record's ``target_uri`` matches the topic's URL terms and is in the sample."""
        url = F.col("target_uri")
        return self.topic.matches_url(url) & self._in_sample(url)

    @cached_property
    def wet(self) -> RecordSource:
        """The source of WET (text) records."""
        return self.record_source("wet", self.pages, self.may_want_record)

    @cached_property
    def wat(self) -> RecordSource:
        """The source of WAT (metadata) records."""
        return self.record_source("wat", self.pages, self.may_want_record)

    def record_source(
        self, record_type: str, pages: DataFrame, prefilter: Column
    ) -> RecordSource:
        """Build a WET or WAT source for ``pages``, scanning only the crawls that hold their files.

        ``prefilter`` is a cheap predicate that all of their records satisfy, such as a match on the
        topic's URL terms. It drops most other records before they are decoded or shuffled.
        """
        requested_files = pages.select(
            "crawl", sibling_path(F.col("warc_filename"), record_type).alias("path")
        )
        required_files = requested_files if self.strict else None
        if self.packed:
            files = self.archives_around(requested_files, f".{record_type}.gz")
            records = read_records(
                filter_by_keys(files, requested_files.select("path").distinct())
            )
            filtered_records = records.filter(prefilter | F.col("damage").isNotNull())
            return RecordSource(filtered_records, files.select("path"), required_files)
        table = self.tables.read(f"{record_type}_records")
        if self.crawls is not None:
            table = FileScope.of(requested_files, f".{record_type}.gz").narrow(table)
        return RecordSource(
            table.filter(prefilter), table.select("path").distinct(), required_files
        )

    def archives_around(
        self, requested_files: DataFrame, expected_suffix: str
    ) -> DataFrame:
        """Return the archive files within the scope of the given ``(crawl, path)`` rows."""
        scope = FileScope.of(requested_files, expected_suffix)
        return scope.narrow(self.tables.archives(scope.crawls))

    @cached_property
    def stop_words(self) -> list[str]:
        """The stop words excluded from keyword candidates."""
        if self.language:
            return StopWordsRemover.loadDefaultStopWords(self.language)
        return [
            row.word
            for row in collect_small(self.tables.read("stop_words"), "stop_words")
        ]

    @property
    def frequency(self) -> Column:
        """The frequency of the topic's terms in the ``text`` column."""
        return term_frequency(F.col("text"), self.topic.counted_terms)

    def with_keyword(self, texts: DataFrame) -> DataFrame:
        """Add a ``keywords`` column extracted from ``text``."""
        return with_keyword(texts, **self._extractor)

    def keyword_list(self, count: int, max_similarity: float) -> Column:
        """Extract up to ``count`` keywords from the ``text`` column, excluding near-duplicates."""
        selection_options = {"count": count, "max_similarity": max_similarity}
        return keyword_list(F.col("text"), **self._extractor, **selection_options)

    def fetch_texts(self, *steps: fetch.TextStep, **metrics: Column) -> DataFrame:
        """Return every page with its text or derived columns, or a ``drop_reason`` if it has none.

        ``steps`` and ``metrics`` define the derived columns. Steps are expensive and full texts are
        large, so in either case records that match no page are filtered out first.
        """

        def transform_records(records: DataFrame) -> DataFrame:
            if steps or not metrics:
                records = fetch.prefilter_text_records(records, self.keep_pages().pages)
            return fetch.measure_texts(records, *steps, **metrics)

        transformed = self.wet.read(transform_records)
        return fetch.fetch_text(self.pages, transformed)

    def texts(self, *steps: fetch.TextStep, **metrics: Column) -> DataFrame:
        """Return the pages from :meth:`fetch_texts` that have text."""
        return fetch.kept(self.fetch_texts(*steps, **metrics))

    def frequencies(self) -> DataFrame:
        """Return the pages that have text, with their ``word_frequency``."""
        return self.texts(word_frequency=self.frequency)

    def fetch_metadata(self, *steps: fetch.MetadataStep) -> DataFrame:
        """Return every page with its parsed metadata, or a ``drop_reason`` if it has none.

        ``steps`` reduce the parsed records before the shuffle.
        """
        parsed = self.wat.read(fetch.parse_metadata)
        for step in steps:
            parsed = step(parsed)
        return fetch.fetch_metadata(self.pages, parsed)

    @cached_property
    def metadata(self) -> DataFrame:
        """The result of :meth:`fetch_metadata`, materialized for jobs that read it repeatedly."""
        return materialize(self.fetch_metadata())

    def publish(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Overwrite this study's crawls in ``dataset`` with ``df`` and read the result back."""
        self.store.replace(dataset, df, self._covered_crawls())
        return self.store.read(dataset, self.crawls)

    def report_fetch(self, job: str, fetched: DataFrame, source: RecordSource) -> None:
        """Report per-crawl topic row counts, dropped pages and, if ``packed``, unusable files."""
        is_dropped = F.col("drop_reason").isNotNull()
        counts = fetched.groupBy("crawl").agg(
            weighted_count().alias("n_topic_rows"),
            weighted_count(is_dropped).alias("n_dropped"),
        )
        dropped = fetch.with_file_failure_reasons(
            fetched.filter(is_dropped), source.files
        )
        report_tasks = [
            lambda: self.store.report(f"{job}_pages", counts),
            lambda: self.publish_dropped(job, dropped),
        ]
        if self.packed:
            unusable_files = fetch.find_unusable_files(fetched, source.files)
            report_tasks.append(
                lambda: self.store.report_table(f"{job}_files", unusable_files)
            )
        run_concurrently(self.spark, *report_tasks)

    def publish_fetched(
        self, job: str, dataset: Dataset, fetched: DataFrame, **columns: Column
    ) -> DataFrame:
        """Publish the topic rows whose text fetch succeeded and report the dropped rows.

        ``fetched`` is read several times. ``columns`` are computed for the published rows only.
        """
        valid_pages = fetch.kept(fetched)
        published, _ = run_concurrently(
            self.spark,
            lambda: self.publish(
                dataset,
                repeat_rows(valid_pages.withColumns(columns), counts=valid_pages),
            ),
            lambda: self.report_fetch(job, fetched, self.wet),
        )
        return published

    def publish_dropped(self, job: str, fetched: DataFrame) -> DataFrame:
        """Write the pages that have a ``drop_reason``."""
        dropped = fetched.withColumnRenamed("drop_reason", "reason").dropna(
            subset=["reason"]
        )
        return self.publish(dropped_pages(job), dropped)

    @cached_property
    def _stored_pages(self) -> DataFrame:
        return materialize(selection.distinct_pages(self.rows))

    @property
    def _extractor(self) -> dict:
        return {
            "stop_words": self.stop_words,
            "max_words": self.keyword_words,
            "window": self.keyword_window,
            "phrases_only": self.phrases_only,
        }

    def _in_sample(self, url: Column) -> Column:
        return selection.in_sample(url, *self.sample) if self.sample else F.lit(True)

    def _covered_crawls(self) -> Iterator[str]:
        if self.crawls is not None:
            yield from self.crawls
        else:
            indexed_crawls = self.tables.index.select("crawl").distinct()
            yield from (
                row.crawl
                for row in collect_small(indexed_crawls, "the list of indexed crawls")
            )
