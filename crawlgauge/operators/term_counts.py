"""Per-document term and phrase statistics, implemented as Arrow UDFs.

Every statistic depends on a single document. Counting in Arrow batches keeps one row per document,
whereas native Spark aggregates would need one row per token and three sets per term, at several
times the cost. Scoring and ranking are handled by :mod:`crawlgauge.operators.keywords`.

Tokens are runs of letters and digits, and terms are lower-cased tokens. A sentence ends at a line
feed, or at ``.``, ``!`` or ``?`` before a space; only sentences with tokens are numbered.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlgauge.functions.text import TOKEN_CHARACTERS
from crawlgauge.memory import release_free_memory

SENTENCE_END = r"\n|[.!?] "
MIN_TERM_LENGTH = 3

# Documents are processed in chunks of roughly this many bytes to bound per-task memory.
GROUP_BYTES = 1 << 20

_COUNTS_FIELDS = """usual_tf: double, largest_tf: bigint, terms: array<struct<
    spelling: string, first_position: bigint, tf: bigint, n_upper: bigint, n_capital: bigint,
    median_sentence: double, sentence_share: double, left_ratio: double, right_ratio: double,
    is_stop: boolean>>"""
_PHRASES_SCHEMA = "array<struct<spelling: string, first_position: bigint, tf: bigint, terms: array<int>>>"


def count_terms(
    text: Column,
    stop_words: Sequence[str],
    window: int = 1,
    for_best: int | None = None,
) -> Column:
    """Return a struct of the document's ``terms``, ``largest_tf`` and ``usual_tf``.

    ``usual_tf`` is the mean term frequency plus one standard deviation, excluding stop words.
    A term's ``spelling`` is its surface form at ``first_position``. ``n_upper`` counts all-caps
    occurrences, and ``n_capital`` counts other capitalised ones that do not start a sentence. The
    left and right ratios are distinct neighbours divided by total neighbours, within ``window``
    tokens in the same sentence. ``is_stop`` flags stop words and very short terms.

    If ``for_best`` is set, only candidates for the top ``for_best`` keywords are returned.
    """
    count = partial(_Tokens.terms, window=window, for_best=for_best)
    return _make_count_udf(count, _COUNTS_FIELDS, stop_words)(text)


def count_phrases(
    text: Column, stop_words: Sequence[str], max_words: int, window: int = 1
) -> Column:
    """Return the fields of :func:`count_terms` plus the document's multi-word ``phrases``.

    A phrase is an n-gram of words separated by single spaces that neither starts nor ends with a
    stop word. Its ``terms`` are indices into the document's term list.
    """

    def count(tokens: _Tokens) -> dict:
        return tokens.terms(window) | {"phrases": tokens.phrases(max_words)}

    return _make_count_udf(
        count, f"{_COUNTS_FIELDS}, phrases: {_PHRASES_SCHEMA}", stop_words
    )(text)


def _make_count_udf(
    count: Callable, fields: str, stop_words: Sequence[str]
) -> Callable:
    def count_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stop_word_array = pa.array(stop_words, pa.string())
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy())
                // GROUP_BYTES
            )
            for start, end in pairwise(
                [*np.flatnonzero(_change_mask(chunk_ids)), len(batch)]
            ):
                # Use take(): fill_null() on a slice would allocate memory for the whole batch.
                texts = batch.take(np.arange(start, end)).fill_null("")
                yield _to_struct_array(count(_Tokens(texts, stop_word_array)))
                release_free_memory()

    return F.arrow_udf(count_texts, f"struct<{fields}>")


class _Tokens:
    """A tokenised batch of documents, stored as parallel arrays with one value per token.

    Attributes:
        text, sentence, spelling, entry: zero-based IDs for each token, assigned in order of first
            appearance across the batch. An entry is a distinct (document, term) pair.
        first: the index of each entry's first token.
    """

    def __init__(self, texts: pa.Array, stop_words: pa.Array) -> None:
        sentences = pc.split_pattern_regex(texts, SENTENCE_END)
        # Punctuation yields an empty string when split, which distinguishes it from a single space.
        cleaned = pc.replace_substring_regex(
            sentences.flatten(), f"[^{TOKEN_CHARACTERS} ]+", "  "
        )
        raw_tokens = pc.split_pattern(cleaned, " ")
        non_empty_idx = np.flatnonzero(
            pc.binary_length(raw_tokens.flatten()).to_numpy()
        )
        sentence_idx = pc.list_parent_indices(raw_tokens).to_numpy()[non_empty_idx]
        self.n_texts = len(texts)
        self.text = pc.list_parent_indices(sentences).to_numpy()[sentence_idx]
        self.opens_sentence = _change_mask(sentence_idx)
        self.sentence = np.cumsum(self.opens_sentence) - 1
        self.follows_space = ~self.opens_sentence & (
            np.diff(non_empty_idx, prepend=-1) == 1
        )

        spellings = raw_tokens.flatten().take(non_empty_idx).dictionary_encode()
        self.spellings = spellings.dictionary
        self.spelling = spellings.indices.to_numpy()
        lowered = pa.array(
            [word.lower() for word in np.asarray(self.spellings)], pa.string()
        )
        is_short = pc.less(pc.utf8_length(lowered), MIN_TERM_LENGTH)
        self.is_stop = np.asarray(pc.or_(is_short, pc.is_in(lowered, stop_words)))[
            self.spelling
        ]
        self.is_word = self._matches(r"^\p{L}+$")
        term_ids = lowered.dictionary_encode().indices.to_numpy()[self.spelling]
        self.entry, self.first = _factorize(self.text * len(lowered) + term_ids)

    def terms(self, window: int = 1, for_best: int | None = None) -> dict:
        """Compute the fields returned by :func:`count_terms`."""
        tf = self._tally(self.entry)
        text_ids = self.text[self.first]
        is_stop = self.is_stop[self.first]
        stats = (
            {"tf": tf} | self._capitals() | self._sentences() | self._neighbours(window)
        )
        stats["is_stop"] = is_stop
        selected = (
            slice(None) if for_best is None else self._contenders(stats, for_best)
        )
        first_idx = self.first[selected]
        columns = {name: values[selected] for name, values in stats.items()}
        terms = self._by_text(
            first_idx, self.spellings.take(self.spelling[first_idx]), columns
        )

        max_tf = np.zeros(self.n_texts, np.int64)
        np.maximum.at(max_tf, text_ids, tf)
        n, total, sum_sq = (
            np.bincount(text_ids, ~is_stop * tf**k, self.n_texts) for k in range(3)
        )
        mean_plus_std = (total + np.sqrt(n * sum_sq - total**2)) / np.maximum(n, 1)
        return {"usual_tf": mean_plus_std, "largest_tf": max_tf, "terms": terms}

    def phrases(self, max_words: int) -> pa.Array:
        """Return each document's phrases, built by extending all n-grams one word at a time."""
        is_valid_end = self.is_word & ~self.is_stop
        continues_phrase = np.append(self.is_word & self.follows_space, False)
        start = np.flatnonzero(is_valid_end)
        phrase_ids, ngrams = self.entry[start], []
        for offset in range(1, max_words):
            can_extend = continues_phrase[start + offset]
            start = start[can_extend]
            phrase_ids, first_idx = _factorize(
                phrase_ids[can_extend] << 32 | self.entry[start + offset]
            )
            rows = np.stack(
                [
                    start[first_idx],
                    np.full(len(first_idx), offset + 1),
                    np.bincount(phrase_ids),
                ]
            )
            ngrams.append(rows[:, is_valid_end[start[first_idx] + offset]])
        rows = np.concatenate(ngrams, axis=1)
        start, length, tf = rows[:, np.argsort(rows[0], kind="stable")]

        offsets = pa.array(np.append(0, np.cumsum(length)), pa.int32())
        token_idx = np.repeat(start - _start_offsets(length), length) + np.arange(
            length.sum()
        )
        term_idx = (
            self.entry[token_idx]
            - self._text_starts(self.text[self.first])[self.text[token_idx]]
        )
        terms = pa.ListArray.from_arrays(offsets, pa.array(term_idx, pa.int32()))
        words = pa.ListArray.from_arrays(
            offsets, self.spellings.take(self.spelling[token_idx])
        )
        spellings = pc.binary_join(words, pa.scalar(" ", self.spellings.type))
        return self._by_text(start, spellings, {"tf": tf, "terms": terms})

    def _capitals(self) -> dict:
        is_upper = self._matches(r"^\p{Lu}{2,}$")
        is_capitalised = self._matches(r"^\p{Lu}") & ~is_upper & ~self.opens_sentence
        return {
            "n_upper": self._tally(self.entry[is_upper]),
            "n_capital": self._tally(self.entry[is_capitalised]),
        }

    def _sentences(self) -> dict:
        n_sentences = np.bincount(
            self.text[self.opens_sentence], minlength=self.n_texts
        )
        entry_ids, sentence_idx = _distinct_pairs(
            self.entry, self.sentence - _start_offsets(n_sentences)[self.text]
        )
        count = self._tally(entry_ids)
        start = _start_offsets(count)
        return {
            "median_sentence": sentence_idx[
                start + [(count - 1) // 2, count // 2]
            ].mean(axis=0),
            "sentence_share": count / n_sentences[self.text[self.first]],
        }

    def _neighbours(self, window: int) -> dict:
        entry_ids = self.entry
        sentence_ids = self.sentence
        pairs = [
            np.stack([entry_ids[:-lag], entry_ids[lag:]])[
                :, sentence_ids[:-lag] == sentence_ids[lag:]
            ]
            for lag in range(1, window + 1)
        ]
        left, right = np.concatenate(pairs, axis=1)
        distinct_left, distinct_right = _distinct_pairs(left, right)
        return {
            "left_ratio": self._tally(distinct_right)
            / np.maximum(self._tally(right), 1),
            "right_ratio": self._tally(distinct_left)
            / np.maximum(self._tally(left), 1),
        }

    def _contenders(self, stats: dict, count: int) -> np.ndarray:
        """Return a mask of entries that could rank in their document's top ``count`` keywords.

        Single-occurrence words with the same casing and neighbour statistics differ only by
        position, so only the first ``count`` in each group are candidates.
        """
        group_keys = {
            "text": self.text[self.first],
            "capitals": stats["n_upper"] + stats["n_capital"],
            "neighbours": stats["left_ratio"] + stats["right_ratio"],
        }
        is_candidate = self.is_word[self.first] & ~stats["is_stop"]
        occurs_once = is_candidate & (stats["tf"] == 1)
        is_candidate[occurs_once] = (
            pd.DataFrame(group_keys)[occurs_once].groupby(list(group_keys)).cumcount()
            < count
        )
        return is_candidate

    def _tally(self, entry_ids: np.ndarray) -> np.ndarray:
        return np.bincount(entry_ids, minlength=len(self.first))

    def _matches(self, pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(self.spellings, pattern))[
            self.spelling
        ]

    def _text_starts(self, text_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(text_ids, np.arange(self.n_texts + 1))

    def _by_text(
        self, token_idx: np.ndarray, spellings: pa.Array, stats: dict
    ) -> pa.Array:
        """Group the items that first occur at ``token_idx`` into one list per document."""
        position = token_idx - self._text_starts(self.text)[self.text[token_idx]]
        items = _to_struct_array(
            {"spelling": spellings, "first_position": position} | stats
        )
        return pa.ListArray.from_arrays(
            self._text_starts(self.text[token_idx]).astype(np.int32), items
        )


def _to_struct_array(fields: dict) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _change_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values in an ascending array that differ from the previous value."""
    return np.diff(sorted_values, prepend=-1) > 0


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(lengths) - lengths


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes assigned in order of appearance, and the first index of each code."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.flatnonzero(_change_mask(np.maximum.accumulate(codes)))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two parallel arrays, in ascending order."""
    packed = np.sort(left << 32 | right)
    packed = packed[_change_mask(packed)]
    return packed >> 32, packed & 0xFFFFFFFF
