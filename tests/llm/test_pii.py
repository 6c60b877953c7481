"""Test anchor-expansion PII detection against reference regexes. All PII here is synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlgauge.llm import jobs, pii
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

SCANNER = pii.PiiScanner()


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    weighted = (
        n if i % 2 == 0 else 2 * n - 9 * (n > 4) for i, n in enumerate(digits[::-1])
    )
    return sum(weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_regex_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"@.+- ()a_0129é٣😷İ\n",
    "a.b",
    "a@b.c",
    "255.",
    "256",
    "0001.",
    "5550100",
    "4" + "1" * 15,
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    base_spans = [span for span in SCANNER.spans(text) if span.kind in pii.BASE_KINDS]
    assert base_spans == find_regex_matches(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("😷 jo.1@mail.example.com, 10.0.0.1.", "😷 [EMAIL], [IP]."),
        ("a@b.c@d.e", "[EMAIL]@d.e"),
        ("root@10.0.0.1 or +1 (017) 555-0100", "[EMAIL] or [PHONE]"),
        ("4111-1111 1111-1111", "[CARD]"),
        (
            "10.0.0.1 4111111111111111 4111111111111111",
            "[IP] [LISTED_CARD] [LISTED_CARD]",
        ),
        ("+1 (017) 555-0100 190.137.223.204", "[LISTED_PHONE] [IP]"),
        ("jo [at] example (DOT) org!", "[SPELLED_EMAIL]!"),
        ("ftp://jo:hunter!@host/x", "ftp://[URL_LOGIN]@host/x"),
        ("Pay GB82 WEST 1234 5698 7654 32.", "Pay [IBAN]."),
        (
            "SSN: 000-12-3456, account no. 12345678",
            "SSN: [ACCOUNT], account no. [ACCOUNT]",
        ),
        ("Tel. (020) 555-0100", "Tel. [LOCAL_PHONE]"),
        ('API_TOKEN = "00ff00ff00ff"', 'API_TOKEN = "[SECRET]"'),
        ("at 12b Old Mill Road, Town", "at [ADDRESS], Town"),
    ],
)
def test_redacts_each_pii_kind(text, redacted):
    assert SCANNER.redact(text) == redacted


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("4111 1111 1111 1111 10.0.0.1", "[CARD] [IP]"),
        ("10.0.0.1 4111-1111-1111-1111", "[IP] [CARD]"),
        ("+44 20 7946 0958 4111 1111 1111 1111", "[LISTED_PHONE] [CARD]"),
    ],
)
def test_redacts_card_number_adjacent_to_other_digits(text, redacted):
    assert SCANNER.redact(text) == redacted


PII_FRAGMENTS = [
    "token=",
    "://",
    ":",
    "[at]",
    "[IP]",
    "tel ",
    " Street",
    "10.0.0.1",
    "4111 1111 1111 1111",
]


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS + PII_FRAGMENTS), max_size=25).map("".join)
)
def test_redacted_text_has_no_regex_matches(text):
    assert find_regex_matches(SCANNER.redact(text)) == []


@pytest.mark.parametrize(
    "text",
    [
        "Version 4.0, 1.2.3.256, 4111111111111112 and +1 2",
        "the secret: happiness. The hotel 12345678 is 3 miles down the road",
        "GB83 WEST 1234 5698 7654 32, https://example.org:80/@jo, me@home",
        "9" * 200_000 + ".1.1.1 " + "a" * 200_000 + "@" * 100_000 + "1 " * 100_000,
    ],
    ids=["numbers", "cues", "lookalikes", "huge runs"],
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.spans(text) == []


def test_sample_matches_reference_regexes(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        spans = find_regex_matches(text)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    actual = sorted(jobs.personal_data(spark, sample_dir).collect())
    assert [row[:-1] for row in actual] == [row[:-1] for row in sorted(expected)]
    assert all(
        row.spans.startswith(expected_row[-1])
        for row, expected_row in zip(actual, sorted(expected))
    )


def test_preserves_edge_case_rows(spark):
    long_text = generate_text(40_000)
    docs_df = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (9, f"{long_text} a@b.c")])
    )
    expected_df = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (9, f"{long_text} [EMAIL]")])
    )
    assert_rows_equal(pii.redact_personal_data(docs_df), expected_df)
    spans = [row.spans for row in pii.find_personal_data(docs_df).collect()]
    assert spans == [[]] * len(make_edge_case_rows()) + [
        [("email", len(long_text) + 1, len(long_text) + 6)]
    ]
    assert pii.find_personal_data(
        pii.redact_personal_data(documents(spark, []))
    ).isEmpty()
