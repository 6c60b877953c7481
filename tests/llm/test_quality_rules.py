"""Test line filters with examples, and document metrics against a pure-Python reference."""

import random
import re
from collections import Counter

from crawlgauge.llm import jobs
from crawlgauge.llm.quality_rules import clean_documents
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_matches_definition,
    documents,
    make_edge_case_rows,
    physical_plan,
    generate_text,
    with_clashing_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def figures(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * len(repeated_indices) > len(words)
    n_chars = sum(map(len, words))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        base_failed,
    )


def test_sample_matches_reference_without_shuffle_or_python_udfs(spark, sample_dir):
    result_df = jobs.quality_rules(spark, sample_dir)
    assert not re.search("Exchange|Python", physical_plan(result_df))
    assert_matches_definition(result_df, "quality_rules", sample_dir, "documents")


def test_metrics_match_reference_for_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "c\n", "😷", "\n", "\r", "\x0b", "\x1c", " ", "# ", "<"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ]
    result_df = clean_documents(with_clashing_columns(documents(spark, rows)))
    expected = [(doc_id, "extra", *figures(text or "")) for doc_id, text in rows]
    assert_rows_equal(result_df.select("doc_id", "words", *METRIC_COLUMNS), expected)
    assert result_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()
    assert clean_documents(documents(spark, [])).isEmpty()


def test_drops_failing_lines_and_rejects_documents_over_loss_threshold(spark):
    good_text = generate_text(90)
    bad_lines = [
        "Home | News » Contact.",
        "ALL RIGHTS RESERVED.",
        "Read more",
        "WOW!!! BUY!!! $$$",
    ]
    rows = [
        (1, "\n".join([*bad_lines[:2], good_text, "", *bad_lines[2:]])),
        (
            2,
            f"{good_text}\n"
            + generate_text(200, 1).replace(".", "").replace("\n", " "),
        ),
    ]
    accepted, rejected = (
        clean_documents(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert (accepted.clean_text, accepted.kept) == (f"{good_text}\n", True)
    assert accepted.n_navigation_lines == accepted.n_boilerplate_lines == 1
    assert accepted.n_punctuation_lines == 2
    removed_chars = sum(map(len, bad_lines))
    assert accepted.lost_share == removed_chars / (
        removed_chars + len(good_text.replace("\n", ""))
    )
    assert (rejected.clean_text, rejected.base_failed, rejected.kept) == (
        good_text,
        False,
        False,
    )
