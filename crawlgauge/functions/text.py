"""Decoding, term counting and tokenization of page text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters and decimal digits, for use inside a regex character class.
TOKEN_CHARACTERS = r"\p{L}\p{Nd}"
WHITE_SPACE = " \t\r\n"


def decode_text(payload: Column) -> Column:
    """Decode bytes as strict UTF-8 without normalization, or return null if they are invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def count_substring(text: Column, term: Column | str) -> Column:
    """Count the non-overlapping occurrences of a literal, non-empty term."""
    term = F.lit(term)
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, term))
    return (removed_bytes / F.octet_length(term)).cast("long")


def count_term_occurrences(text: Column, terms: Sequence[str]) -> Column:
    """Sum the case-insensitive occurrence counts of each term. Terms must be lowercase."""
    lowered = F.lower(text)
    return sum(
        (count_substring(lowered, term) for term in terms), F.lit(0).cast("long")
    )


def count_space_delimited_tokens(text: Column) -> Column:
    """Count space-delimited tokens. Other whitespace is not treated as a delimiter."""
    return count_substring(text, " ") + 1


def term_frequency(text: Column, terms: Sequence[str]) -> Column:
    """Return occurrences per token: 0 for empty text; can exceed 1 if tokens match repeatedly."""
    return count_term_occurrences(text, terms) / count_space_delimited_tokens(text)


def tokenize(text: Column) -> Column:
    """Extract alphanumeric tokens, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(f"[{TOKEN_CHARACTERS}]+"), 0)


def lower_tokens(text: Column) -> Column:
    """Tokenize the text and lowercase each token."""
    return F.transform(tokenize(text), lambda token: F.lower(token))


def replace_slashes(text: Column) -> Column:
    """Replace slashes with spaces, so that a model reads paths and alternatives as words."""
    return F.replace(text, F.lit("/"), F.lit(" "))


def first_n_words(text: Column, count: int) -> Column:
    """Return the first ``count`` words, joined by single spaces."""
    words = F.split(F.btrim(text, F.lit(WHITE_SPACE)), f"[{WHITE_SPACE}]+", count + 1)
    return F.array_join(F.slice(words, 1, count), " ")
