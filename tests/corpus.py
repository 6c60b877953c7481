"""Builders for small test input tables. All URLs, texts and corrupt records are synthetic."""

import gzip
import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2020, 3, 2, tzinfo=timezone.utc)
FIRST, SECOND, EMPTY, LAST = CRAWLS = [
    f"CC-MAIN-2020-{week}" for week in (10, 16, 24, 29)
]
UNLISTED = "CC-MAIN-2020-05"
LEXICON = {
    "sadness": ["grief"],
    "joy": ["Glad", "glad"],
    "anger": ["rage"],
    "fear": ["dread"],
    "surprise": ["wow"],
    "love": ["wow"],
    "neutral": ["meh"],
}

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_INT = pa.int32()
_RECORD = {
    "path": _TEXT,
    "ordinal": _INT,
    "crawl": _TEXT,
    "rec_type": _TEXT,
    "target_uri": _TEXT,
    "warc_date": _TIME,
    "content_type": _TEXT,
}
_ANNOTATIONS = pa.list_(pa.struct({"result": _TEXT, "metadata": pa.map_(_TEXT, _TEXT)}))
COLUMNS = {
    "crawl_index": {
        "url": _TEXT,
        "url_host_name": _TEXT,
        "url_host_tld": _TEXT,
        "fetch_time": _TIME,
        "fetch_status": _INT,
        "content_mime_type": _TEXT,
        "content_languages": _TEXT,
        "warc_filename": _TEXT,
        "warc_record_offset": _INT,
        "warc_record_length": _INT,
        "warc_segment": _TEXT,
        "crawl": _TEXT,
        "subset": _TEXT,
    },
    "wet_records": _RECORD | {"payload": pa.binary()},
    "wat_records": _RECORD | {"payload": _TEXT},
    "archive_files": {
        "path": _TEXT,
        "crawl": _TEXT,
        "stored_at": _TIME,
        "content": pa.binary(),
    },
    "emotion_annotations": {
        "annotation_id": pa.int64(),
        "url": _TEXT,
        "annotated_at": _TIME,
        "document": _ANNOTATIONS,
        "pred_class": _ANNOTATIONS,
    },
    "crawl_list": {"crawl": _TEXT, "started_at": _TIME, "ended_at": _TIME},
    "topic_rules": {"topic": _TEXT}
    | dict.fromkeys(("tlds", "url_terms", "text_terms"), pa.list_(_TEXT)),
    "stop_words": {"word": _TEXT},
    "emotion_lexicon": {"term": _TEXT, "emotion": _TEXT},
}


def news_url(name: str, host: str = "www.example.uk") -> str:
    return f"https://{host}/news/covid-{name}"


def file_path(crawl: str, kind: str = "warc", number: int = 0) -> str:
    suffix = "warc.gz" if kind == "warc" else f"warc.{kind}.gz"
    return f"crawl-data/{crawl}/segments/0/{kind}/part-{number}.{suffix}"


def wat_json(
    url: str, html: dict | None = None, kind: str | None = "response", **headers
) -> str:
    response = {"Headers": headers, "HTML-Metadata": html}
    return json.dumps(
        {
            "Envelope": {
                "WARC-Header-Metadata": {"WARC-Type": kind, "WARC-Target-URI": url},
                "Payload-Metadata": {"HTTP-Response-Metadata": response},
            }
        }
    )


def link_entries(*links: str | None) -> list[dict]:
    return [{"url": link} for link in links]


def make_warc_record(
    payload: bytes, url: str | None = None, kind: str = "conversion"
) -> bytes:
    """Build an uncompressed WARC record."""
    target_header = f"WARC-Target-URI: {url}\r\n" if url else ""
    header_block = f"WARC/1.0\r\nWARC-Type: {kind}\r\n{target_header}Content-Length: {len(payload)}\r\n\r\n"
    return header_block.encode() + payload + b"\r\n\r\n"


def compress_records(*records: bytes) -> bytes:
    return b"".join(gzip.compress(record, mtime=0) for record in records)


def write_table(name: str, rows: list[dict], file: Path) -> None:
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(COLUMNS[name])), file)


class Corpus:
    """Builder for all input tables, pre-populated with the static reference data."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in COLUMNS}
        self._next = defaultdict(int)
        for crawl in CRAWLS:
            self.add("crawl_list", crawl, START, START + timedelta(days=14))
        for word in ("the", "and", "with", "Upper"):
            self.add("stop_words", word)
        for emotion, terms in LEXICON.items():
            for term in terms:
                self.add("emotion_lexicon", term, emotion)

    def add(self, table_name: str, *values) -> dict:
        self.rows[table_name].append(dict(zip(COLUMNS[table_name], values)))
        return self.rows[table_name][-1]

    def capture(
        self, url: str, crawl: str = FIRST, file: int = 0, copies: int = 1, **overrides
    ) -> dict:
        host = url.split("/")[2]
        warc_path = file_path(crawl, number=file)
        offset = 100 * self._take(warc_path)
        location = (warc_path, offset, 100, "0", crawl, "warc")
        tld = host.split(".")[-1]
        row = self.add("crawl_index", url, host, tld, START, 200, None, None, *location)
        row.update(overrides)
        self.rows["crawl_index"] += [row] * (copies - 1)
        return row

    def text(
        self, url: str, text: str | bytes, crawl: str = FIRST, file: int = 0
    ) -> dict:
        payload = text.encode() if isinstance(text, str) else text
        return self._record("wet", "conversion", url, payload, crawl, file)

    def metadata(
        self, url: str, payload: str, crawl: str = FIRST, file: int = 0
    ) -> dict:
        return self._record("wat", "metadata", url, payload, crawl, file)

    def page(
        self, url: str, text, links=(), crawl: str = FIRST, file: int = 0, **overrides
    ) -> None:
        self.capture(url, crawl, file, **overrides)
        self.text(url, text, crawl, file)
        self.metadata(url, wat_json(url, {"Links": link_entries(*links)}), crawl, file)

    def archive(self, path: str, content: bytes) -> None:
        self.add("archive_files", path, FIRST, START, content)

    def annotation(
        self, number: int, texts, labels, annotated_at: datetime = START
    ) -> dict:
        def build_annotations(results, metadata):
            if results is None:
                return None
            return [
                None if r is None else {"result": r, "metadata": metadata}
                for r in results
            ]

        document = build_annotations(texts, None)
        predictions = build_annotations(labels, [("confidence", "0.5")])
        url = news_url(str(number))
        return self.add(
            "emotion_annotations", number, url, annotated_at, document, predictions
        )

    def write(self, data_dir: Path) -> str:
        for name, rows in self.rows.items():
            write_table(name, rows, data_dir / f"{name}.parquet")
        return str(data_dir)

    def _record(
        self, kind: str, rec_type: str, url: str, payload, crawl: str, file: int
    ) -> dict:
        path = file_path(crawl, kind, file)
        values = (path, self._take(path), crawl, rec_type, url, START, None, payload)
        return self.add(f"{kind}_records", *values)

    def _take(self, path: str) -> int:
        self._next[path] += 1
        return self._next[path] - 1


def make_edge_case_corpus() -> Corpus:
    """Build a corpus in which nearly every row exercises an edge case."""
    corpus = Corpus()
    a, b, c, d = (news_url(name) for name in "abcd")
    special_chars_url = news_url('"é", \\ 😷 ', "Other.example.uk")
    corpus.page(
        a,
        "Masks and COVID grief. Masks help! covid\ncovid",
        [b, b, "covid-c"],
        copies=3,
    )
    corpus.page(
        a,
        "Rage at coronavirus RULES? rage",
        [],
        file=1,
        fetch_time=START - timedelta(1),
    )
    corpus.page(
        b,
        "\ufeffMASKS  glad/GLAD\twow\r\n\u00a0covid ",
        [a, special_chars_url, "#top", "mailto:x@y"],
    )
    corpus.page(c, "", ["https://user@OUT.example.com:8080/x", "http://[bad", None])
    corpus.page(
        d, "the 12 ab a1b2 ... and", ["../news/./covid-d", "?q", "", "//[::1]/x"]
    )
    corpus.page(
        special_chars_url,
        "Ñandú 山川木 ñandú. Привет wow covid",
        [a, "/"],
        url_host_name=None,
    )
    corpus.capture(b)
    corpus.text(b, "a later record for the same URL")
    corpus.page(a, "Vaccine dread covid " * 300 + "glad " * 500, [b], SECOND)
    corpus.page(b, "Masks grief", [a], SECOND)
    corpus.page(b, "Schools meh", [b], LAST)
    corpus.page(d, "Vaccine wow", [b, d], LAST)
    corpus.page(a, "Early covid grief", [a], UNLISTED)
    corpus.page("https://x.example.uk/cornavirus", "dread dread glad", copies=2)
    corpus.page(
        "https://x.example.uk/NEWS/COVID_19%20epidemic", "12% of 3.5 (aaa) Covid-19"
    )
    corpus.page("https://x.example.org/news/covid", "covid aaaa", warc_record_length=0)
    corpus.page(news_url("upper"), "covid", url_host_tld="UK")
    corpus.page(news_url("null"), "covid", url_host_tld=None, warc_record_offset=-1)
    corpus.page(news_url("robots"), "covid", subset="robotstxt")

    undecodable_page_url = news_url("bytes")
    corpus.page(undecodable_page_url, b"covid \xed\xa0\x80", [a])
    corpus.text(undecodable_page_url, "a later, valid record")
    corpus.capture(news_url("no-record"))
    corpus.capture(news_url("no-file"), file=7)
    html_head = {"Base": "/news/", "Link": [], "Scripts": [{"href": "x"}, None]}
    for name, payloads in {
        "request": [
            wat_json(a, kind="request"),
            wat_json(news_url("new"), {"Links": link_entries(a)}),
        ],
        "only-request": [wat_json(a, kind="request")],
        "cut": [wat_json(a, kind="request")[:-1], wat_json(a, {"Links": []})],
        "trailing": [wat_json(news_url("trailing"), {"Links": []}) + "x"],
        "untyped": [wat_json(a, kind=None), wat_json(a)],
        "base": [
            wat_json(
                news_url("base"), {"Head": html_head, "Links": link_entries("covid-a")}
            )
        ],
        "header": [wat_json(news_url("header"), **{"Content-Location": "/alt"})],
        "lower": [wat_json(news_url("lower"), {}, **{"content-location": "/alt"})],
    }.items():
        corpus.capture(news_url(name))
        for payload in payloads:
            corpus.metadata(news_url(name), payload)
    for table_name in ("wet_records", "wat_records"):
        corpus.rows[table_name] = (
            corpus.rows[table_name][::-1] + corpus.rows[table_name][:3]
        )

    url_terms = ["COVID", "/news/", None]
    corpus.add("topic_rules", "news", ["uk", "uk", None], url_terms, ["covid", "Covid"])
    corpus.add(
        "topic_rules", "literal", ["uk"], ["_19%"], ["12%", "3.5", "(aaa)", "", None]
    )
    corpus.add("topic_rules", "any_org", ["org"], [], ["aa", "a"])
    corpus.add("topic_rules", "no_terms", ["uk"], ["cornavirus"], [])
    corpus.add("topic_rules", "nowhere", [], [], ["covid"])

    annotation_cases = [
        (["glad wow"], ["joy"]),
        (["dread", "more"], ["fear"]),
        (["..."], ["anger", "joy"]),
        ([""], ["love"]),
        ([None], ["sadness"]),
        (["rage"], [None, "anger"]),
        (["rage"], ["Anger "]),
        ([], ["joy"]),
        ([], []),
        (None, ["joy"]),
        (["grief"], None),
    ]
    for i, (texts, labels) in enumerate(annotation_cases):
        corpus.annotation(i, texts, labels, START + timedelta(days=i, seconds=-1))
    corpus.rows["emotion_annotations"] += corpus.rows["emotion_annotations"][:2]
    return corpus
