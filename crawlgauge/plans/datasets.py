"""Datasets that jobs write to their output directory, partitioned by crawl."""

from dataclasses import replace

from crawlgauge.sources.results import CSV_OPTIONS, Dataset
from crawlgauge.sources.schemas import SCHEMAS

WORD_FREQUENCY = Dataset("news_word_frequency", "url string, word_frequency double")
KEYWORDS = Dataset("news_keywords", "url string, keywords string")
RANKED_VERTICES = Dataset("pagerank/vertices", "id string, pagerank double")
RANKED_EDGES = Dataset("pagerank/edges", "src string, dst string, weight double")
PT_SCORE = Dataset("PT_score", "url string, pt_score double")
PAGE_PROFILE = Dataset(
    "page_profile",
    "url string, n_captures bigint, word_frequency double, pagerank double, pt_score double,"
    " keywords string, emotion string",
)
PAGE_LABELS = Dataset(
    "page_labels", "url string, warc_filename string, emotion string, confidence double"
)
NEGATIVE_PAGES = Dataset("negative_pages", "url string, summary string, emotion string")

WORD_CLOUD_MAPS = Dataset("word_clouds", "weights map<string, double>", "json", {})
_EXPORT_COLUMNS = "name string, value double, url string"
TOP_KEYWORDS_JSON = Dataset("top_keywords/json", _EXPORT_COLUMNS, "json", {})
TOP_KEYWORDS_CSV = Dataset("top_keywords/csv", _EXPORT_COLUMNS, "csv", CSV_OPTIONS)
KEYWORD_URL_MAPS = Dataset("top_keywords/urls", "urls map<string, string>", "json", {})

# The analysis deduplicates by URL, so its tables are separate from the per-capture ones above.
ANALYSIS_FREQUENCY = Dataset("analysis/word_frequency", WORD_FREQUENCY.columns)
ANALYSIS_KEYWORDS = Dataset("analysis/keywords", KEYWORDS.columns)
ANALYSIS_IMPORTANCE = Dataset(
    "analysis/importance", "keywords string, n_pages bigint, importance double"
)

_INPUT_COLUMNS = {
    name: columns.replace(" crawl string,", "") for name, columns in SCHEMAS.items()
}
WET_RECORDS = Dataset("wet_records.parquet", _INPUT_COLUMNS["wet_records"])
WAT_RECORDS = Dataset("wat_records.parquet", _INPUT_COLUMNS["wat_records"])
INDEX_QUARANTINE = Dataset(
    "index_quarantine",
    _INPUT_COLUMNS["crawl_index"] + ", rules array<string>, n_rows bigint",
)


def get_dataset_for_weighting(dataset: Dataset, weighted: bool) -> Dataset:
    """Return the weighted or unweighted variant of a word cloud or export dataset.

    Unweighted outputs are written under ``unweighted/`` so that both variants can coexist.
    """
    return dataset if weighted else replace(dataset, name=f"unweighted/{dataset.name}")


def dropped_pages(job_name: str) -> Dataset:
    """Return the dataset of pages dropped by a job, with each page's source file and reason."""
    return Dataset(
        f"dropped_pages/{job_name}",
        "url string, path string, reason string, n_rows bigint",
    )
