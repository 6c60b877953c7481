"""Tests for revisions of synthetic pages against hand-computed and brute-force results."""

import random
import re
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from crawlgauge.operators.revisions import term_changes
from crawlgauge.plans.text.changes import page_revisions
from tests.compare import assert_rows_equal
from tests.corpus import FIRST, LAST, SECOND, START, UNLISTED, Corpus, news_url


def test_page_revisions_compares_text_with_previous_version(spark, tmp_path):
    corpus = Corpus()
    edited_url, gap_url, emptied_url, one_crawl_url = map(
        news_url, ("edited", "gap", "emptied", "once")
    )
    corpus.page(edited_url, "masks masks rule", crawl=UNLISTED, copies=3)
    corpus.page(edited_url, "Rule, MASKS  masks!", crawl=FIRST)
    corpus.page(
        edited_url, "fetched later", crawl=SECOND, fetch_time=START + timedelta(days=1)
    )
    corpus.page(edited_url, "masks rule rule école", crawl=SECOND, file=1, copies=2)
    corpus.page(edited_url, "a larger file name", crawl=SECOND, file=2)
    corpus.page(gap_url, "same", crawl=FIRST)
    corpus.page(gap_url, b"\xff", crawl=SECOND)
    corpus.page(gap_url, b"\xff", crawl=LAST)
    corpus.page(gap_url, "same", crawl=LAST, file=1)
    corpus.page(emptied_url, "all gone", crawl=FIRST)
    corpus.page(emptied_url, "", crawl=LAST)
    corpus.page(one_crawl_url, "one", file=0)
    corpus.page(one_crawl_url, "two", file=1)
    data_dir = corpus.write(tmp_path)
    expected = [
        (edited_url, FIRST, UNLISTED, True, 0, 0),
        (edited_url, SECOND, FIRST, True, 2, 1),
        (gap_url, LAST, FIRST, False, 0, 0),
        (emptied_url, LAST, FIRST, True, 0, 2),
    ]
    expected = [(crawl, url, *rest) for url, crawl, *rest in expected]
    assert_rows_equal(page_revisions(spark, data_dir), expected)
    assert_rows_equal(
        page_revisions(spark, data_dir, crawls=[FIRST, LAST]), expected[2:]
    )


def test_term_changes_matches_counter_reference(spark):
    rng = random.Random(0)
    words = "a A b école ÉCOLE 19 b2b 山 - .".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(200)]
    texts += ["", "long text " * 50_000, "text " * 60_000, ""]
    expected = []
    for pair_id, pair in enumerate(zip(texts, texts[1:])):
        old, new = (Counter(re.findall(r"\w+", text.lower())) for text in pair)
        expected.append((pair_id, (new - old).total(), (old - new).total()))
    rows = list(zip(range(len(texts)), texts, texts[1:]))
    pairs_df = spark.createDataFrame(rows, "number int, old string, new string")
    changes_df = pairs_df.withColumn(
        "changes", term_changes(F.col("old"), F.col("new"))
    )
    assert_rows_equal(changes_df.select("number", "changes.*"), expected)
