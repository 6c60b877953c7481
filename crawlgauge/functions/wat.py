"""Parse the JSON capture metadata stored in WAT files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlgauge.functions.common import bind

# The WAT fields used by the jobs. All are optional.
ENVELOPE_SCHEMA = """struct<
    `WARC-Header-Metadata`: struct<`WARC-Type`: string, `WARC-Target-URI`: string>,
    `Payload-Metadata`: struct<`HTTP-Response-Metadata`: struct<
        Headers: struct<`Content-Location`: string>,
        `HTML-Metadata`: struct<
            Head: struct<
                Base: string,
                Link: array<struct<url: string>>,
                Scripts: array<struct<url: string>>>,
            Links: array<struct<url: string>>>>>>"""

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def parse_wat(text: Column) -> Column:
    """Parse a WAT document into a flat struct; null unless the text is one valid JSON value.

    Fields: ``warc_type``, ``src`` (the envelope's target URI), ``content_location``, ``base``, and
    the arrays ``head_links``, ``scripts`` and ``links``, with null for an entry that has no URL.
    """

    # Spark ignores anything after the first JSON value, so wrap the text in an array between two
    # sentinels. They contain its hash, so it can't forge them. Valid input gives exactly 3 items.
    def parse(digest: Column) -> Column:
        sentinel = F.concat(F.lit('{"seal":"'), digest, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"items":['), F.concat_ws(",", sentinel, text, sentinel), F.lit("]}")
        )
        schema = f"items array<struct<seal: string, Envelope: {ENVELOPE_SCHEMA}>>, rejected string"
        return bind(
            F.from_json(wrapped, schema, _STRICT_JSON), lambda wat: unwrap(wat, digest)
        )

    def unwrap(wat: Column, digest: Column) -> Column:
        first, document, last = (F.get(wat["items"], index) for index in range(3))
        sentinels_match = (first["seal"] == digest) & (last["seal"] == digest)
        is_valid = (F.size(wat["items"]) == 3) & wat["rejected"].isNull()
        return F.when(sentinels_match & is_valid, _flatten(document))

    return bind(F.sha2(text, 256), parse)


def _flatten(document: Column) -> Column:
    header = document["Envelope"]["WARC-Header-Metadata"]
    response = document["Envelope"]["Payload-Metadata"]["HTTP-Response-Metadata"]
    html = response["HTML-Metadata"]
    return F.struct(
        header["WARC-Type"].alias("warc_type"),
        header["WARC-Target-URI"].alias("src"),
        response["Headers"]["Content-Location"].alias("content_location"),
        html["Head"]["Base"].alias("base"),
        html["Head"]["Link"]["url"].alias("head_links"),
        html["Head"]["Scripts"]["url"].alias("scripts"),
        html["Links"]["url"].alias("links"),
    )
