"""Per-document keyword and key phrase extraction, scored as in YAKE (Campos et al., 2020).

Lower scores are better. Each text is scored independently, so no shuffle is needed.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.common import bind
from crawlgauge.operators.term_counts import count_phrases, count_terms

# Scores within this factor of each other are tied. Ties are broken by first occurrence.
TIE_FACTOR = 1 + 1e-9

# Default similarity threshold, which allows almost no overlap with higher-ranked keywords.
KEYWORD_SIMILARITY = 0.1


def term_statistics(
    pages: DataFrame, stop_words: Sequence[str], window: int = 1
) -> DataFrame:
    """Return one row per page and ``term`` in its ``text``, with the features used for scoring."""
    terms = _expand_text(
        pages, F.inline(count_terms(F.col("text"), stop_words, window)["terms"])
    )
    stats = terms.withColumn("spelling", F.lower("spelling")).withColumnRenamed(
        "spelling", "term"
    )
    return stats.drop("first_position")


def with_keyword(
    pages: DataFrame,
    stop_words: Sequence[str],
    max_words: int = 1,
    window: int = 1,
    phrases_only: bool = False,
) -> DataFrame:
    """Add ``keywords``: the top :func:`keyword_list` result for each ``text``, or null if none."""
    keywords = keyword_list(F.col("text"), stop_words, max_words, window, phrases_only)
    return pages.withColumn("keywords", F.explode_outer(keywords))


def keyword_list(
    text: Column,
    stop_words: Sequence[str],
    max_words: int = 1,
    window: int = 1,
    phrases_only: bool = False,
    count: int = 1,
    max_similarity: float = KEYWORD_SIMILARITY,
) -> Column:
    """Return up to ``count`` keywords, best first, spelt as they first appear in the text.

    If ``max_words`` is above 1, phrases of up to that many words are also candidates, and
    ``phrases_only`` excludes single words. ``max_similarity`` works as in :func:`top_phrases`, so
    it never affects the first keyword.
    """
    if phrases_only and max_words < 2:
        raise ValueError(
            f"a phrase has at least two words, so max_words can't be {max_words}"
        )
    candidates = []
    if not phrases_only and count == 1:
        candidates.append(_top_terms(text, stop_words, count, window))
    elif not phrases_only:
        # The similarity filter may reject any number of terms, so keep them all as candidates.
        term_counts = count_terms(text, stop_words, window, for_best=sys.maxsize)
        candidates.append(bind(term_counts, _score_terms))
    if max_words > 1:
        candidates.append(
            bind(count_phrases(text, stop_words, max_words, window), _score_phrases)
        )
    return _select_top_dissimilar(F.concat(*candidates), count, max_similarity)[
        "spelling"
    ]


def top_keywords(
    pages: DataFrame, stop_words: Sequence[str], count: int, window: int = 1
) -> DataFrame:
    """Return ``(position, keywords, score)`` for each page's top ``count`` words."""
    top_terms = _top_terms(F.col("text"), stop_words, count, window)
    return _expand_text(pages, F.inline(_with_positions(top_terms, "keywords")))


def top_phrases(
    pages: DataFrame,
    stop_words: Sequence[str],
    count: int = 5,
    max_words: int = 3,
    max_similarity: float = 0.6,
    window: int = 1,
) -> DataFrame:
    """Return ``(position, phrase, score)`` for each page's top ``count`` multi-word phrases.

    Phrases are selected greedily in score order, skipping any whose similarity to an already
    selected phrase exceeds ``max_similarity``. Similarity is the greater of the word overlap
    coefficient and 1 minus the edit distance normalised by the longer phrase's length.
    """
    if max_words < 2:
        raise ValueError(
            f"a phrase has at least two words, so max_words can't be {max_words}"
        )
    phrases = bind(
        count_phrases(F.col("text"), stop_words, max_words, window), _score_phrases
    )
    selected = _select_top_dissimilar(phrases, count, max_similarity)
    return _expand_text(pages, F.inline(_with_positions(selected, "phrase")))


def _select_top_dissimilar(scored: Column, count: int, max_similarity: float) -> Column:
    if count == 1:
        return F.array_compact(F.array(F.array_min(scored)))

    def append_if_dissimilar(selected: Column, candidate: Column) -> Column:
        is_similar = F.exists(
            selected, lambda item: _similarity(item, candidate) > max_similarity
        )
        should_append = (F.size(selected) < count) & ~is_similar
        return F.when(should_append, F.array_append(selected, candidate)).otherwise(
            selected
        )

    initial = F.array().cast(
        "array<struct<score double, first_position bigint, spelling string>>"
    )
    return F.aggregate(F.sort_array(scored), initial, append_if_dissimilar)


def _expand_text(pages: DataFrame, generator: Column) -> DataFrame:
    return pages.select("*", generator).drop("text")


def _with_positions(sorted_items: Column, field_name: str) -> Column:
    return F.transform(
        sorted_items,
        lambda item, index: F.struct(
            (index + 1).alias("position"),
            item["spelling"].alias(field_name),
            item["score"].alias("score"),
        ),
    )


def _to_scored_struct(item: Column, score: Column) -> Column:
    """Wrap a term or phrase in a struct that sorts by score, then by first position."""
    return F.struct(
        score.alias("score"),
        item["first_position"].alias("first_position"),
        item["spelling"].alias("spelling"),
    )


def _term_weight(term: Column, counts: Column) -> Column:
    """Compute the YAKE weight: low for early, frequent, capitalised terms in recurring contexts."""
    tf = term["tf"]
    casing = F.greatest(term["n_upper"], term["n_capital"]) / (1 + F.ln(tf))
    position = F.ln(F.ln(3 + term["median_sentence"]))
    frequency_and_spread = tf / counts["usual_tf"] + term["sentence_share"]
    relatedness = (
        1 + (term["left_ratio"] + term["right_ratio"]) * tf / counts["largest_tf"]
    )
    return relatedness * position / (casing + frequency_and_spread / relatedness)


def _score_terms(counts: Column) -> Column:
    def score(term: Column) -> Column:
        # Equivalent to weight / (tf * (1 + weight)), rearranged to evaluate the weight only once.
        return _to_scored_struct(
            term, 1 / (term["tf"] * (1 + 1 / _term_weight(term, counts)))
        )

    return F.transform(counts["terms"], score)


def _top_terms(
    text: Column, stop_words: Sequence[str], count: int, window: int
) -> Column:
    def break_ties(scored: Column, lowest: Column) -> Column:
        def to_sort_key(term: Column) -> Column:
            tie_score = F.array_min(
                F.filter(lowest, lambda s: term["score"] <= s * TIE_FACTOR)
            )
            return F.struct(tie_score, term["first_position"], term.alias("term"))

        cutoff = F.array_max(lowest) * TIE_FACTOR
        candidates = F.filter(scored, lambda term: term["score"] <= cutoff)
        return F.slice(F.sort_array(F.transform(candidates, to_sort_key)), 1, count)[
            "term"
        ]

    def select(scored: Column) -> Column:
        lowest_scores = F.slice(F.sort_array(scored["score"]), 1, count)
        return bind(lowest_scores, lambda lowest: break_ties(scored, lowest))

    return bind(
        bind(count_terms(text, stop_words, window, for_best=count), _score_terms),
        select,
    )


def _score_phrases(counts: Column) -> Column:
    """Score phrases as ``product(weights) / (tf * (1 + sum(weights)))``, ignoring stop words."""

    def score(phrase: Column, weights: Column) -> Column:
        indices, one = phrase["terms"], F.lit(1.0)
        product = F.aggregate(
            indices, one, lambda acc, i: acc * F.coalesce(weights[i], one)
        )
        total = F.aggregate(
            indices, one, lambda acc, i: acc + F.coalesce(weights[i], F.lit(0.0))
        )
        return _to_scored_struct(phrase, product / (phrase["tf"] * total))

    term_weights = F.transform(
        counts["terms"],
        lambda term: F.when(~term["is_stop"], _term_weight(term, counts)),
    )
    return bind(
        term_weights,
        lambda weights: F.transform(counts["phrases"], lambda p: score(p, weights)),
    )


def _similarity(left: Column, right: Column) -> Column:
    a = F.lower(left["spelling"])
    b = F.lower(right["spelling"])
    word_sets = [F.array_distinct(F.split(phrase, " ")) for phrase in (a, b)]
    overlap = F.size(F.array_intersect(*word_sets)) / F.least(*map(F.size, word_sets))
    return F.greatest(
        overlap, 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))
    )
