"""RFC 3986 URL resolution, host extraction and sibling archive file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlgauge.functions.common import bind, string_array

_SCHEME = r"(?:[A-Za-z][A-Za-z0-9+.\-]*:)"
_ORIGIN = rf"{_SCHEME}?+(?://[^/?#]*+)?+"
_ORIGIN_PATH_REST = rf"(?s)^({_ORIGIN})([^?#]*)(.*)"
_HOST_AND_PORT = r"//(?:[^/?#]*@)?([^/?#]*)"

SIBLING_KINDS = ("wet", "wat")


def sibling_path(warc_filename: Column, kind: str) -> Column:
    """Return the path of the text (``wet``) or metadata (``wat``) file for a WARC file."""
    if kind not in SIBLING_KINDS:
        raise ValueError(f"kind must be one of {SIBLING_KINDS}, not {kind!r}")
    path = F.replace(warc_filename, F.lit("/warc/"), F.lit(f"/{kind}/"))
    return F.replace(path, F.lit("warc.gz"), F.lit(f"warc.{kind}.gz"))


def url_host(url: Column) -> Column:
    """Extract the lowercase host of an HTTP(S) URL, without user info or port; null if absent."""
    host_and_port = F.regexp_extract(url, f"(?i)^https?:{_HOST_AND_PORT}", 1)
    return F.nullif(
        F.lower(F.regexp_replace(host_and_port, r":[0-9]*\z", "")), F.lit("")
    )


def is_valid_link(link: Column) -> Column:
    """Check that a link is non-null and its host has no unmatched square bracket."""
    host = F.regexp_extract(link, f"^{_SCHEME}?{_HOST_AND_PORT}", 1)
    has_unmatched_bracket = F.regexp_replace(host, r"\[[^\[\]]*\]", "").rlike(r"[\[\]]")
    return link.isNotNull() & ~(
        (link.contains("[") | link.contains("]")) & has_unmatched_bracket
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the base URL ``base``.

    A link with a scheme is returned unchanged. Nothing is escaped or normalized, so fragments,
    case, spaces and non-ASCII characters are preserved.
    """
    prefix = (
        F.when(link.startswith("//"), F.regexp_extract(base, f"^{_SCHEME}?", 0))
        .when(link.startswith("/"), F.regexp_extract(base, f"^{_ORIGIN}", 0))
        .otherwise(_directory(base))
    )
    merged = F.concat(prefix, link)
    may_have_dot_segments = (
        link.startswith(".") | link.contains("/.") | base.contains("/.")
    )
    # Cheap string checks short-circuit the regex for most links.
    has_scheme = link.startswith("https:") | (
        link.contains(":") & link.rlike(f"^{_SCHEME}")
    )
    return (
        F.when(has_scheme, link)
        .when(
            (link == "") | link.startswith("#"),
            F.concat(F.substring_index(base, "#", 1), link),
        )
        .when(
            link.startswith("?"), F.concat(F.regexp_extract(base, "^[^?#]*", 0), link)
        )
        .when(may_have_dot_segments, bind(merged, _remove_dot_segments))
        .otherwise(merged)
    )


def _directory(url: Column) -> Column:
    """Truncate a URL after the last slash of its path. An empty path is treated as ``/``."""
    directory = F.regexp_extract(url, f"^{_ORIGIN}(?:[^?#]*/)?", 0)
    return F.regexp_replace(directory, rf"^{_SCHEME}?//[^/]*\z", "$0/")


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        F.regexp_extract(url, _ORIGIN_PATH_REST, group) for group in (1, 2, 3)
    )
    # Leading dot segments have no parent to resolve to, and a trailing one denotes a directory.
    path = F.regexp_replace(path, r"^(?:\.\.?(?:/|\z))++", "")
    path = F.regexp_replace(path, r"/\.\.?\z", "$0/")

    def step(acc: Column, segment: Column) -> Column:
        return (
            F.when(
                segment == "/..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
            )
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, F.array(segment)))
        )

    segments = F.regexp_extract_all(path, F.lit("/[^/]*|[^/]+"), 0)
    return F.concat(
        origin, F.array_join(F.aggregate(segments, string_array([]), step), ""), suffix
    )
