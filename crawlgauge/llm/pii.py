"""Detect and redact personally identifiable information (PII) by expanding anchors.

One Aho-Corasick pass over a text finds its anchors: at-signs, digits, URL schemes, and keywords
such as "token" or "street". A small parser for each PII kind then inspects only the characters
around its anchor, determines the span boundaries, and validates the match.

The base kinds are exactly the leftmost, non-overlapping matches of these patterns, per kind.
A match that fails validation is dropped without a retry.

- ``email``: ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``
- ``ip``: ``[0-9]+(\\.[0-9]+){3}``, with octets of at most 255
- ``card``: ``[0-9]([ -]?[0-9])+``, with 13 to 19 digits that pass the Luhn check
- ``phone``: ``\\+[0-9][ ().0-9-]+[0-9]``, with 9 to 15 digits

The additional kinds are ``spelled_email`` ("jo [at] example [dot] org"), ``url_login`` (URL
credentials), ``listed_card`` and ``listed_phone`` (card or phone numbers next to other numbers),
``iban``, ``account`` and ``local_phone`` (numbers after a keyword), ``secret`` (the value assigned
to a keyword such as "password") and ``address`` (house number and street). Spans of different kinds
may overlap.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

_DIGITS = frozenset(string.digits)
_DIALLING_PREFIXES = [f"+{digit}" for digit in string.digits]
_EMAIL_LOCAL_CHARS = frozenset(f"{string.ascii_letters}{string.digits}._%+-")

# Patterns that the parsers match forward from a given position.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+", re.I
)
_DOTTED_QUAD = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGIT_RUN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_NUMBER = re.compile(r"[0-9]+")
_INTL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_INTL_PHONE_BEFORE_NUMBER = re.compile(
    r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?=[ .]* [0-9(])"
)
_LOGIN = re.compile(r"[^\s/?#@:]*:[^\s/?#@]+(?=@)")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_LABEL = r"(?i:\.? ?(?:number|no\.?|nr\.?|id)?(?: is)?) ?[:=#]? ?"
_ACCOUNT = re.compile(
    _LABEL + r"([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})(?![ -]?[0-9]|\w)"
)
_LOCAL_PHONE = re.compile(
    _LABEL + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})(?![ -]?[0-9]|\w)"
)
_ASSIGNED_VALUE = re.compile(
    r"""["']? {0,2}[:=] {0,2}["']?(?!\[[A-Z_]+\])([^\s"',;]{8,})"""
)
_STREET_PREFIX = re.compile(r"\b[0-9]{1,5}[A-Za-z]?,?(?: [A-Z][\w'.-]{1,24}){1,3}\Z")
_MAX_STREET_CHARS = 90


class Span(NamedTuple):
    """A PII match, with offsets in code points and an exclusive ``end``."""

    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """A candidate match. Valid or not, it consumes all anchors of its kind before ``end``."""

    start: int
    end: int
    is_valid: bool = True


def _expand_left(text: str, pos: int, allowed: frozenset, floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _passes_luhn(digits: str) -> bool:
    if not 13 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _parse_email(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    local_start = _expand_left(text, start, _EMAIL_LOCAL_CHARS, floor)
    domain = _DOMAIN.match(text, end)
    return (
        _ParseResult(local_start, domain.end())
        if domain and local_start < start
        else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    start -= text[start - 1 : start] == " "
    local_start = _expand_left(text, start, _EMAIL_LOCAL_CHARS, floor)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        _ParseResult(local_start, domain.end())
        if domain and local_start < start
        else None
    )


def _parse_ip(text: str, start: int, end: int, floor: int) -> _ParseResult:
    if quad := _DOTTED_QUAD.match(text, start):
        octets = [octet.lstrip("0").zfill(3) for octet in quad[0].split(".")]
        return _ParseResult(
            *quad.span(), all(len(octet) == 3 and octet <= "255" for octet in octets)
        )
    return _ParseResult(*_NUMBER.match(text, start).span(), False)


def _parse_card(text: str, start: int, end: int, floor: int) -> _ParseResult:
    number = _DIGIT_RUN.match(text, start)
    return _ParseResult(
        *number.span(), _passes_luhn(number[0].replace(" ", "").replace("-", ""))
    )


def _parse_card_in_list(text: str, start: int, end: int, floor: int) -> _ParseResult:
    number = _NUMBER.match(text, start)
    context = (
        text[max(start - 2, 0) : start][::-1],
        text[number.end() : number.end() + 2],
    )
    is_in_list = any(side[:1] in (" ", "-") and side[1:] in _DIGITS for side in context)
    return _ParseResult(*number.span(), is_in_list and _passes_luhn(number[0]))


def _parse_phone(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    number = _INTL_PHONE.match(text, start)
    return number and _ParseResult(
        *number.span(), 9 <= sum(map(str.isdigit, number[0])) <= 15
    )


def _parse_phone_in_list(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    number = _INTL_PHONE_BEFORE_NUMBER.match(text, start)
    return number and _ParseResult(
        *number.span(), not _parse_phone(text, start, end, floor).is_valid
    )


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> _ParseResult | None:
    credentials = _LOGIN.match(text, end)
    return credentials and _ParseResult(*credentials.span())


def _parse_iban(text: str, start: int, end: int, floor: int) -> _ParseResult:
    if start >= 2 and (number := _IBAN.match(text, start - 2)):
        iban = number[0].replace(" ", "")
        numeric_iban = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
        return _ParseResult(*number.span(), len(iban) >= 15 and numeric_iban % 97 == 1)
    return _ParseResult(*_NUMBER.match(text, start).span(), False)


def _make_value_parser(pattern: re.Pattern) -> Callable:
    def parse(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
        if text[start - 1 : start].isalpha() or not (match := pattern.match(text, end)):
            return None
        return _ParseResult(*match.span(1))

    return parse


def _parse_secret(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    value = _ASSIGNED_VALUE.match(text, end)
    return value and _ParseResult(*value.span(1), not value[1].rstrip(".!?").isalpha())


def _parse_address(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    if not text[start + 1].isupper() or text[end : end + 1].isalpha():
        return None
    prefix = _STREET_PREFIX.search(text, max(start - _MAX_STREET_CHARS, floor), start)
    return prefix and _ParseResult(prefix.start(), end)


# The parser and lowercase anchors for each kind, in the order in which spans are reported.
_DETECTORS = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ip, string.digits),
    "card": (_parse_card, string.digits),
    "phone": (_parse_phone, _DIALLING_PREFIXES),
    "spelled_email": (_parse_obfuscated_email, ["[at]", "(at)"]),
    "url_login": (_parse_url_credentials, ["://"]),
    "listed_card": (_parse_card_in_list, string.digits),
    "listed_phone": (_parse_phone_in_list, _DIALLING_PREFIXES),
    "iban": (_parse_iban, string.digits),
    "account": (
        _make_value_parser(_ACCOUNT),
        ["account", "acct", "passport", "social security", "ssn"],
    ),
    "local_phone": (
        _make_value_parser(_LOCAL_PHONE),
        ["fax", "mobile", "phone", "tel", "telephone"],
    ),
    "secret": (
        _parse_secret,
        ["api-key", "api_key", "apikey", "passwd", "password", "secret", "token"],
    ),
    "address": (
        _parse_address,
        [" avenue", " boulevard", " drive", " lane", " road", " street"],
    ),
}
KINDS = tuple(_DETECTORS)


class PiiScanner:
    """A reusable scanner that finds and redacts PII spans in text."""

    def __init__(self) -> None:
        parsers_by_anchor = defaultdict(list)
        for kind, (parse, anchors) in _DETECTORS.items():
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind, parse))
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return all PII spans, sorted in ``KINDS`` order and then by start offset."""
        # ASCII-only case folding preserves character offsets.
        folded = text.encode("ascii", "replace").lower().decode()
        cursors = dict.fromkeys(KINDS, 0)
        spans = []
        for last, (length, parsers) in self._automaton.iter(folded):
            start = last + 1 - length
            for kind, parse in parsers:
                if start >= cursors[kind] and (
                    result := parse(text, start, last + 1, cursors[kind])
                ):
                    cursors[kind] = result.end
                    if result.is_valid:
                        spans.append(Span(kind, result.start, result.end))
        return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))

    def redact(self, text: str) -> str:
        """Replace each span with ``[KIND]``, repeating until no spans remain.

        Redacting one match can expose another, such as a card number whose digits ran into an IP
        address. Every pass removes some original characters, so the loop terminates.
        """
        while spans := self.spans(text):
            text = _redact_spans(text, spans)
        return text


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders, merging overlapping spans under the first one's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add or replace a ``spans`` column with the PII spans found in each full ``text``.

    Null or empty text has no spans. Rows are scanned independently without a shuffle, so duplicate
    rows and null ids are preserved.
    """

    @F.arrow_udf(SPANS_SCHEMA)
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py() or "") for text in texts], _ARROW_SPANS_TYPE
            )

    return docs.withColumn("spans", find_spans("text"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace all PII in ``text`` with ``[KIND]`` placeholders. Nulls are preserved."""

    @F.arrow_udf("string")
    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()

        def redact_or_none(text: str) -> str | None:
            return redacted if (redacted := scanner.redact(text)) != text else None

        for texts in batches:
            yield pa.array(
                [redact_or_none(text.as_py() or "") for text in texts], pa.string()
            )

    return docs.withColumn("text", F.coalesce(redact_batches("text"), "text"))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
