"""Change detection for a URL's text across successive crawls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlgauge.functions.text import lower_tokens
from crawlgauge.operators.skew import lookup


def recaptured(pages: DataFrame) -> DataFrame:
    """Return the pages whose URL appears in more than one crawl. Reads ``pages`` twice."""
    urls = pages.groupBy("url").agg((F.min("crawl") < F.max("crawl")).alias("recurs"))
    return lookup(pages, urls.filter("recurs").select("url"), ["url"])


def compare_revisions(texts: DataFrame) -> DataFrame:
    """Compare each ``(crawl, url, text)`` with the URL's text in its most recent earlier crawl.

    Expects one row per crawl and URL, so window partition size is bounded by the number of crawls.
    Returns ``crawl, url, previous_crawl, changed`` and the fields of :func:`term_changes`.
    """
    url_window = Window.partitionBy("url").orderBy("crawl")
    lag_cols = {
        f"previous_{name}": F.lag(name).over(url_window) for name in ("crawl", "text")
    }
    old_text = F.col("previous_text")
    new_text = F.col("text")
    has_changed = old_text != new_text
    changes = F.when(has_changed, term_changes(old_text, new_text))
    return (
        texts.withColumns(lag_cols)
        .filter(F.col("previous_crawl").isNotNull())
        .withColumn("changed", has_changed)
        .select("crawl", "url", "previous_crawl", "changed", F.inline(F.array(changes)))
        .fillna(0, ["n_added", "n_removed"])
    )


def term_changes(old_text: Column, new_text: Column) -> Column:
    """Count added and removed term occurrences, returning an ``(n_added, n_removed)`` struct.

    Terms from both texts are sorted together within the row to avoid a shuffle. A term's old
    occurrences sort first and count as removals. Each new occurrence then cancels a removal or,
    if none remain, counts as an addition.
    """

    def tag_tokens(text: Column, is_new: bool) -> Column:
        flag = F.lit(is_new).alias("is_new")
        return F.transform(
            lower_tokens(text), lambda term: F.struct(term.alias("term"), flag)
        )

    def merge(acc: Column, token: Column) -> Column:
        unmatched = F.when(acc["term"] == token["term"], acc["unmatched"]).otherwise(0)
        removed_delta = F.when(~token["is_new"], 1).when(unmatched > 0, -1).otherwise(0)
        n_added = acc["n_added"] + (removed_delta == 0).cast("long")
        return _tally(
            token["term"],
            unmatched + removed_delta,
            n_added,
            acc["n_removed"] + removed_delta,
        )

    def finish(acc: Column) -> Column:
        return acc.dropFields("term", "unmatched")

    zero = F.lit(0).cast("long")
    sorted_tokens = F.sort_array(
        F.concat(tag_tokens(old_text, False), tag_tokens(new_text, True))
    )
    return F.aggregate(
        sorted_tokens, _tally(F.lit(""), zero, zero, zero), merge, finish
    )


def _tally(*values: Column) -> Column:
    field_names = ("term", "unmatched", "n_added", "n_removed")
    return F.struct(*(value.alias(name) for name, value in zip(field_names, values)))
