"""Line-level cleaning: drop lines that fail a rule, then flag documents by the fraction removed.

All logic uses per-row Spark expressions, so the operator is a single scan without a shuffle.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.common import bind
from crawlgauge.llm.expressions import (
    has_word,
    indices,
    text_or_empty,
    total,
    unpack_struct,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?…。！？؟।"
MENU_SEPARATORS = "|»›·•"

# Common phrases in legal notices and site prompts that surround the main content.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Line and document thresholds. A removed line is attributed to the first rule it fails.

    - ``navigation``: two or more menu separators, between items of at most ``max_menu_item_chars``
      characters on average.
    - ``boilerplate``: a case-insensitive phrase match in a line of at most ``max_notice_chars``.
    - ``punctuation``: no sentence-ending punctuation anywhere, or more than ``max_symbol_share`` of
      the characters are symbols or exclamation marks.
    """

    max_menu_item_chars: int = 30
    boilerplate: tuple[str, ...] = BOILERPLATE
    max_notice_chars: int = 200
    max_symbol_share: float = 0.15
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each document's cleaned text, quality metrics and filter flags.

    - ``clean_text``: passing and blank lines; ``n_<rule>_lines``: the count of failing lines.
    - ``lost_share``: the fraction of characters in non-blank lines that was removed.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier one) and ``n_repeat_words`` (words covered by a repeated trigram), all computed on the
      full original text.
    - ``base_failed``: too few words or too many repeated words. ``kept``: not ``base_failed``, and
      ``lost_share`` is at most ``max_lost_share``.

    Null text is treated as empty: its metrics are 0 and ``kept`` is false. Rows are evaluated
    independently, so duplicate rows and null ids are preserved. Input columns with these names are
    replaced.
    """
    text = text_or_empty()
    word_stats = bind(F.regexp_extract_all(text, F.lit(WORD), 0), _word_stats)
    line_results = bind(F.split(text, "\n"), lambda lines: _clean_lines(lines, rules))
    # A generator evaluates its input once, however many downstream columns and filters use it.
    with_metrics = docs.select(
        F.struct("*").alias("row"),
        _count_characters(text, SYMBOLS).alias("n_symbols"),
        F.inline(
            F.array(F.struct(word_stats.alias("words"), line_results.alias("lines")))
        ),
    ).select("row", "words.*", "n_symbols", "lines.*")

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    with_flags = with_metrics.withColumns(
        {"base_failed": base_failed, "kept": passes_filters}
    )
    new_columns = with_flags.columns[1:]
    return with_flags.select(
        *unpack_struct("row", docs.columns, new_columns), *new_columns
    )


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule the line fails, or null if it fails none."""
    length = F.length(line)
    is_menu = bind(
        _count_characters(line, MENU_SEPARATORS),
        lambda count: (count >= 2)
        & (length <= rules.max_menu_item_chars * (count + 1)),
    )
    phrases = "|".join(map(re.escape, rules.boilerplate)) or "(?!)"
    is_boilerplate = (length <= rules.max_notice_chars) & line.rlike(f"(?iu){phrases}")
    is_symbol_heavy = (
        _count_characters(line, f"{SYMBOLS}!") > rules.max_symbol_share * length
    )
    return (
        F.when(~has_word(line), None)
        .when(is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(f"[{SENTENCE_ENDS}]") | is_symbol_heavy, "punctuation")
    )


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    def tag_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"), first_failed_rule(line, rules).alias("rule")
        )

    def summarise(tagged: Column, nonblank: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return F.size(F.filter(tagged, lambda x: x.rule == rule)).cast("long")

        passed = F.filter(tagged, lambda x: x.rule.isNull())
        failed = F.filter(tagged, lambda x: x.rule.isNotNull())
        removed_fraction = F.try_divide(
            total(failed.line, F.length), total(nonblank, F.length)
        )
        return F.struct(
            (F.size(nonblank) - F.size(F.array_distinct(nonblank)))
            .cast("long")
            .alias("n_dup_lines"),
            *(count_failures(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
            F.coalesce(removed_fraction, F.lit(0.0)).alias("lost_share"),
            F.array_join(passed.line, "\n").alias("clean_text"),
        )

    return bind(
        F.transform(lines, tag_line),
        lambda tagged: bind(
            F.filter(lines, has_word), lambda nonblank: summarise(tagged, nonblank)
        ),
    )


def _word_stats(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    A numeric sort finds the few n-grams that share a hash; only those are compared as text.
    """
    position_mask = (1 << 32) - 1

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.xxhash64(*get_ngram(start)).bitwiseAND(~position_mask) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.slice(
        indices(words), 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _filter_duplicated_keys(
        F.transform(starts, pack_hash_and_start), lambda x: F.shiftright(x, 32)
    )
    repeated = _filter_duplicated_keys(
        F.transform(candidates, unpack_ngram), lambda x: x.words
    )
    covered = F.transform(
        repeated, lambda x: F.sequence(x.start, x.start + WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_duplicated_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return bind(F.sort_array(items), keep_duplicates)


def _count_characters(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{re.escape(characters)}]")).cast("long")
