"""Test keyword extraction on edge cases and key phrases against a brute-force reference."""

import math
import random
import re
import statistics
from collections import Counter

import pyarrow as pa
import pytest

from crawlgauge.operators import keywords, term_counts
from crawlgauge.plans.definitions import load_query
from crawlgauge.plans.keywords import extraction
from tests import plain
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.corpus import Corpus, news_url

STOP_WORDS = ["the", "and"]


def pages(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "page int, text string")


def random_texts(count):
    rng = random.Random(0)
    words = "mask Mask MASK masks rule Rules the and of école ÉCOLE 19 b2b vaccine queue".split()
    separators = [" "] * 9 + [". ", ", ", "\n", "  ", "-", "! "]
    return [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(80))
        )
        for _ in range(count)
    ]


def test_keyword_extraction_edge_cases(spark):
    expected = {
        None: None,
        "": None,
        "... !\n": None,
        "the ab 123 x2y": None,
        "Zebra apple": "Zebra",
        "vaccine queue. Then VACCINE news": "queue",
        "vaccine, VACCINE and the Vaccine": "vaccine",
        "the " * 50_000 + "Finally": "Finally",
    }
    keywords_df = keywords.with_keyword(pages(spark, expected), STOP_WORDS)
    assert {row.text: row.keywords for row in keywords_df.collect()} == expected


def test_score_ties_are_broken_by_first_occurrence(spark):
    keywords_df = keywords.top_keywords(
        pages(spark, ["of zeta beta alpha gamma of"]), STOP_WORDS, 3
    )
    assert [row.keywords for row in keywords_df.orderBy("position").collect()] == [
        "zeta",
        "beta",
        "alpha",
    ]


@pytest.mark.parametrize(
    "job", [extraction.keyword_term_stats, extraction.page_keyword_scores]
)
def test_keyword_jobs_match_sql_definition_on_random_texts(spark, tmp_path, job):
    corpus, rng = Corpus(), random.Random(1)
    symbols = [*"aabbABéÉßǅ山٣7²_'😷", *" " * 6, ". ", ".", "?\t", "\n", "\r"]
    for page_id, text in enumerate(random_texts(100)):
        noise = "".join(rng.choices(symbols, k=rng.randrange(400)))
        corpus.page(news_url(f"{page_id}-words"), text)
        corpus.page(news_url(f"{page_id}-noise"), noise)
    data_dir = corpus.write(tmp_path)
    assert_matches_sql(job(spark, data_dir), load_query(job.__name__), data_dir)


def test_language_option_selects_stop_words(spark, tmp_path):
    corpus = Corpus()
    corpus.page(news_url("a"), "Aber aber aber Masken")
    keywords_df = extraction.page_keyword_scores(
        spark, corpus.write(tmp_path), language="german"
    )
    assert [row.keywords for row in keywords_df.collect()] == ["Masken"]


def test_term_statistics_are_independent_of_batching(spark, monkeypatch):
    pages_df = pages(spark, random_texts(40)).coalesce(1)
    batched_stats = keywords.term_statistics(pages_df, STOP_WORDS).collect()
    monkeypatch.setattr(term_counts, "GROUP_BYTES", 1)
    assert_rows_equal(keywords.term_statistics(pages_df, STOP_WORDS), batched_stats)


def test_count_phrases_does_not_retain_copy_of_batch(monkeypatch):
    monkeypatch.setattr(term_counts.F, "arrow_udf", lambda function, _: function)
    batch = pa.array([None, *["mask rules " + "x" * 4000] * 8000])
    baseline_bytes = pa.total_allocated_bytes()
    n_texts = 0
    for counts in term_counts.count_phrases(iter([batch]), STOP_WORDS, 3):
        n_texts += len(counts)
        assert pa.total_allocated_bytes() - baseline_bytes < batch.nbytes / 2
    assert n_texts == len(batch)


def term_weights(terms):
    counts = [term.tf for term in terms if not term.is_stop]
    weights = {}
    for term in (term for term in terms if not term.is_stop):
        tf_normalizer = statistics.mean(counts) + statistics.pstdev(counts)
        relatedness = 1 + (term.left_ratio + term.right_ratio) * term.tf / max(
            t.tf for t in terms
        )
        casing = max(term.n_upper, term.n_capital) / (1 + math.log(term.tf))
        position = math.log(math.log(3 + term.median_sentence))
        weights[term.term] = (
            relatedness
            * position
            / (casing + (term.tf / tf_normalizer + term.sentence_share) / relatedness)
        )
    return weights


def test_wider_window_counts_more_neighbours(spark):
    pages_df = pages(spark, ["one one one two. two", *random_texts(30)])
    terms = keywords.term_statistics(pages_df, STOP_WORDS, window=2).collect()
    ratios = [(t.term, t.left_ratio, t.right_ratio) for t in terms if t.page == 0]
    assert_rows_equal(ratios, [("one", 1 / 3, 2 / 5), ("two", 1 / 2, 0.0)])
    for top_keyword in keywords.top_keywords(
        pages_df, STOP_WORDS, 1, window=2
    ).collect():
        page_terms = [term for term in terms if term.page == top_keyword.page]
        weights = term_weights(page_terms)
        candidates = [
            term for term in page_terms if term.term in weights and term.term.isalpha()
        ]
        scores = [weights[t.term] / (t.tf * (1 + weights[t.term])) for t in candidates]
        assert top_keyword.score == pytest.approx(min(scores))


def phrase_scores(text, weights, max_words):
    counts = Counter()
    for segment in re.findall(r"\w+(?: \w+)*", text.lower()):
        words = segment.split()
        for length in range(2, max_words + 1):
            for start in range(len(words) - length + 1):
                phrase = words[start : start + length]
                if (
                    all(map(str.isalpha, phrase))
                    and phrase[0] in weights
                    and phrase[-1] in weights
                ):
                    counts[" ".join(phrase)] += 1
    scores = {}
    for phrase, tf in counts.items():
        word_weights = [weights[word] for word in phrase.split() if word in weights]
        scores[phrase] = math.prod(word_weights) / (tf * (1 + sum(word_weights)))
    return scores


def is_too_similar(a, b):
    words_a, words_b = set(a.split()), set(b.split())
    overlap = len(words_a & words_b) / min(len(words_a), len(words_b))
    return max(overlap, 1 - plain.edit_distance(a, b) / max(len(a), len(b))) > 0.6


@pytest.mark.parametrize("max_words", [2, 4])
def test_top_phrases_selects_by_score_and_skips_near_duplicates(spark, max_words):
    texts = ["", "the and", "one, two", *random_texts(30)]
    pages_df = pages(spark, texts)
    terms = keywords.term_statistics(pages_df, STOP_WORDS).collect()
    actual = (
        keywords.top_phrases(pages_df, STOP_WORDS, 4, max_words)
        .orderBy("position")
        .collect()
    )
    assert len(actual) > 60
    for page, text in enumerate(texts):
        candidates = phrase_scores(
            text, term_weights([t for t in terms if t.page == page]), max_words
        )
        selected = [row for row in actual if row.page == page]
        for row in selected:
            phrase = row.phrase.lower()
            assert row.phrase in text
            assert (
                candidates[phrase]
                == pytest.approx(row.score)
                == min(candidates.values())
            )
            candidates = {
                other: score
                for other, score in candidates.items()
                if not is_too_similar(phrase, other)
            }
        assert len(selected) == 4 or not candidates


def test_page_keywords_respects_window_and_phrase_length_options(spark, tmp_path):
    corpus = Corpus()
    for page_id, text in enumerate(random_texts(40)):
        corpus.page(news_url(str(page_id)), text)
    data_dir = corpus.write(tmp_path)
    words = extraction.page_keyword_scores(spark, data_dir, k=1, window=3).collect()
    phrases = extraction.page_key_phrases(
        spark, data_dir, k=1, max_words=2, window=3
    ).collect()

    def collect_keywords(**options):
        return dict(
            extraction.page_keywords(spark, data_dir, **options).drop("crawl").collect()
        )

    best_words = {row.url: row.keywords for row in words}
    assert collect_keywords(keyword_window=3) == best_words != collect_keywords()
    best_candidates = {
        row.url: row[-2] for row in sorted(words + phrases, key=lambda row: -row.score)
    }
    assert (
        collect_keywords(keyword_window=3, keyword_words=2)
        == best_candidates
        != best_words
    )
