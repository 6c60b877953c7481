"""Track changes to the text of topic pages across crawls."""

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.operators.revisions import recaptured, compare_revisions
from crawlgauge.operators.selection import select_earliest_pages
from crawlgauge.plans.study import Study


def page_revisions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure how much each recaptured topic page changed, to distinguish new text from old.

    For each URL and crawl, the earliest readable text (possibly empty) is compared with the text
    from the most recent prior crawl that has one. ``changed`` flags any difference, while
    ``n_added`` and ``n_removed`` count lowercased words, ignoring order. Texts of URLs that appear
    in only one crawl are filtered out at scan time.
    """
    study = Study(spark, data_dir, **options).narrow_pages(recaptured)
    return compare_revisions(select_earliest_pages(study.texts(), "text"))
