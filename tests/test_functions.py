"""Test column expressions against known values and Python's built-in string methods."""

from datetime import date, datetime, timezone
from itertools import product

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from crawlgauge import Topic
from crawlgauge.functions import common, text, urls
from crawlgauge.functions.wat import parse_wat
from crawlgauge.operators.scoring import combined_score
from tests import plain
from tests.corpus import link_entries, wat_json


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def check(spark, column_fn, expected, data_type="string"):
    assert (
        dict(
            zip(expected, apply_column_function(spark, column_fn, expected, data_type))
        )
        == expected
    )


def test_term_frequency_divides_substring_matches_by_space_delimited_tokens(spark):
    expected = {
        "COVID-19 and coronavirus news": 0.5,
        "covid\ncovid\ncovid": 3.0,
        "a  covid ": 0.25,
        "anticovidcovid": 2.0,
        "no match here": 0.0,
        "": 0.0,
    }
    check(
        spark,
        lambda value: text.term_frequency(value, ["coronavirus", "covid"]),
        expected,
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    strategies.lists(strategies.text("aAéÉ%._ \n\t\u00a0😷/"), min_size=40, max_size=60)
)
def test_text_functions_match_python(spark, texts):
    terms = ["aa", "é", "%", "."]

    def build_text_features(value):
        first_words = text.first_n_words(text.replace_slashes(value), 3)
        return F.struct(
            text.count_term_occurrences(value, terms),
            text.count_space_delimited_tokens(value),
            first_words,
        )

    for value, actual in zip(
        texts, apply_column_function(spark, build_text_features, texts)
    ):
        words = value.translate(str.maketrans("/\n\t", "   ")).split(" ")
        first_words = " ".join([word for word in words if word][:3])
        assert tuple(actual) == (
            sum(map(value.lower().count, terms)),
            len(value.split(" ")),
            first_words,
        )


def test_decode_text_rejects_invalid_utf8_and_preserves_valid_text(spark):
    # Synthetic invalid UTF-8: lone continuation byte, surrogate, overlong and truncated sequences.
    invalid = dict.fromkeys([b"\x80", b"\xed\xa0\x80", b"\xc0\xaf", b"a\xe2\x82"])
    valid = {b"": "", "\ufeff é\0".encode(): "\ufeff é\0"}
    check(spark, text.decode_text, invalid | valid, "binary")


def test_tokenize_extracts_runs_of_letters_and_decimal_digits(spark):
    expected = {
        "It’s 3.5_km² 山川😷É": ["It", "s", "3", "5", "km", "山川", "É"],
        "": [],
    }
    check(spark, text.tokenize, expected)


def test_resolve_url_follows_rfc_3986(spark):
    bases = "http://a/b/c/d;p?q#f http://a http://a?x/y HTTP://a/./b/../c/ x:y/z x:y".split()
    parts = ["", ".", "..", "/", "g", "?", "#", "é x", ":", "\n"]
    links = sorted({"".join(combination) for combination in product(parts, repeat=4)})
    pairs_df = spark.createDataFrame(
        list(product(bases, links)), "base string, link string"
    )
    resolved_df = pairs_df.withColumn(
        "target", urls.resolve_url(F.col("base"), F.col("link"))
    )
    mismatches = [
        row
        for row in resolved_df.collect()
        if row.target != plain.resolve_url(row.base, row.link)
    ]
    assert mismatches[:5] == []


def test_resolve_url_matches_known_values(spark):
    expected = {
        "../c": "http://h.uk/c",
        "../../../c": "http://h.uk/c",
        "//o.uk/x/../y": "http://o.uk/y",
        "?q=1": "http://h.uk/a/b?q=1",
        "#top": "http://h.uk/a/b#top",
        "": "http://h.uk/a/b",
        "c//d/.": "http://h.uk/a/c//d/",
        "HTTP://O.uk/../x": "HTTP://O.uk/../x",
    }
    check(
        spark, lambda link: urls.resolve_url(F.lit("http://h.uk/a/b"), link), expected
    )


def test_is_valid_link_rejects_only_nulls_and_unmatched_host_brackets(spark):
    valid = dict.fromkeys(
        ["", "//[::1]:80/x", "http://h/[x", "/[", "http://u[@h/", "x:["], True
    )
    invalid = dict.fromkeys([None, "http://[bad", "//bad]/x", "http://[a]]"], False)
    check(spark, urls.is_valid_link, valid | invalid)


def test_url_host_extracts_lowercase_http_host(spark):
    expected = {
        "HTTPS://user@WWW.Example.uk:8080/a@b": "www.example.uk",
        "http://h.uk?x": "h.uk",
        "http://[::1]:80#x": "[::1]",
        "http:///x": None,
        "ftp://h.uk": None,
        "/x": None,
    }
    check(spark, urls.url_host, expected)


def test_sibling_path_replaces_all_literal_matches(spark):
    expected = {
        "a/warc/b/warc/c.warc.gz": "a/wet/b/wet/c.warc.wet.gz",
        "warcxgz": "warcxgz",
    }
    check(spark, lambda path: urls.sibling_path(path, "wet"), expected)
    with pytest.raises(ValueError, match="kind"):
        urls.sibling_path(F.lit(""), "warc")


def test_parse_wat_rejects_truncated_and_malformed_json(spark):
    document = wat_json(
        "u", {"Links": link_entries("a", None), "Head": {"Link": [], "scripts": []}}
    )
    # Build malformed inputs by truncating at every position and by appending trailing data.
    malformed = [document[:end] for end in range(len(document))]
    malformed += [
        document + "x",
        document + "}",
        document * 2,
        document.replace('"', "'"),
        None,
    ]
    suffixes = [',"x":1', ',"complete":true} junk', ",{}", ",{}]} junk"]
    suffixes.append('],"items":[{},' + document)
    malformed += [document + suffix for suffix in suffixes]
    parsed, *malformed_results = apply_column_function(
        spark, parse_wat, [f" {document}\n", *malformed]
    )
    assert tuple(parsed) == ("response", "u", None, None, [], None, ["a", None])
    assert set(malformed_results) == {None}


def test_scores_are_not_clamped(spark):
    values = [(1.0, 0.5), (19.0, 1.0), (0.55, 0.0)]
    df = spark.createDataFrame(values, ["pagerank", "word_frequency"])
    assert [row[0] for row in df.select(combined_score()).collect()] == [
        0.5,
        3.0,
        -0.05,
    ]


def test_utc_day_and_week_start_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    sunday_night = datetime(2020, 3, 8, 23, 59, tzinfo=timezone.utc)
    check(spark, common.utc_day, {sunday_night: date(2020, 3, 8)}, "timestamp")
    check(spark, common.utc_week_start, {sunday_night: date(2020, 3, 2)}, "timestamp")


def test_topic_rejects_bare_string():
    with pytest.raises(TypeError, match="tlds"):
        Topic(tlds="uk")
