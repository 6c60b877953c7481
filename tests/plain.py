"""Brute-force reference implementations of the library's algorithms in plain Python."""

import re
import zlib
from collections import Counter

import numpy as np

_URI_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)
_RECORD_PATTERN = re.compile(
    rb"WARC/[^\r]*\r\n((?:[^:\r]+:[^\r]*\r\n)*)\r\n(.*)\r\n\r\n", re.DOTALL
)


def resolve_url(base_url: str, link: str) -> str:
    """Resolve ``link`` per RFC 3986 section 5.2, but return links with a scheme unchanged."""
    scheme, authority, path, query, _ = _URI_PATTERN.fullmatch(base_url).groups("")
    link_scheme, link_authority, link_path, link_query, fragment = (
        _URI_PATTERN.fullmatch(link).groups("")
    )
    if link_scheme:
        return link
    if not link_authority and not link_path:
        return scheme + authority + path + (link_query or query) + fragment
    if not link_authority and not link_path.startswith("/"):
        link_path = (
            "/" if authority and not path else path[: path.rfind("/") + 1]
        ) + link_path
    return (
        scheme
        + (link_authority or authority)
        + _remove_dot_segments(link_path)
        + link_query
        + fragment
    )


def _remove_dot_segments(path: str) -> str:
    segments = []
    while path:
        if dot_match := re.match(r"\.\.?(/|\Z)", path):
            path = path[dot_match.end() :]
        elif dot_match := re.match(r"/\.(\.?)(/|\Z)", path):
            path = "/" + path[dot_match.end() :]
            segments = segments[:-1] if dot_match[1] else segments
        else:
            segments.append(re.match(r"/?[^/]*", path)[0])
            path = path[len(segments[-1]) :]
    return "".join(segments)


def gzip_members(content: bytes) -> tuple[list[bytes], bool]:
    """Return the leading valid gzip members, decompressed, and whether any bytes remain."""
    members = []
    while content:
        decompressor = zlib.decompressobj(31)
        try:
            member = decompressor.decompress(content)
        except zlib.error:
            break
        if not decompressor.eof:
            break
        members.append(member)
        content = decompressor.unused_data
    return members, bool(content)


def unpack(content: bytes) -> tuple[list[tuple[dict, bytes]], bool]:
    """Return the leading valid records of a gzipped WARC file and whether the file is corrupt."""
    members, has_trailing_bytes = gzip_members(content)
    records = []
    for member in members:
        match = _RECORD_PATTERN.fullmatch(member)
        header_block = match[1].decode() if match else ""
        fields = (line.split(":", 1) for line in header_block.split("\r\n")[:-1])
        headers = {name.lower(): value.strip() for name, value in fields}
        if not match or headers.get("content-length") != str(len(match[2])):
            return records, True
        records.append((headers, match[2]))
    return records, has_trailing_bytes or not content


def _transition_matrix(edges: list[tuple[str, str]]) -> tuple[list[str], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge})
    out_degree = Counter(src for src, _ in edges)
    matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        matrix[nodes.index(dst), nodes.index(src)] += 1 / out_degree[src]
    return nodes, matrix


def pagerank(
    edges: list[tuple[str, str]], reset: float = 0.15, iterations: int = 10
) -> dict:
    nodes, matrix = _transition_matrix(edges)
    ranks = np.ones(len(nodes))
    for _ in range(iterations):
        ranks = reset + (1 - reset) * matrix @ ranks
    return dict(zip(nodes, (ranks / ranks.mean()).tolist()))


def pagerank_limit(edges: list[tuple[str, str]]) -> dict:
    nodes, matrix = _transition_matrix(edges)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * matrix, np.full(len(nodes), 0.15)
    )
    return dict(zip(nodes, (ranks / ranks.mean()).tolist()))


def components(edges: list[tuple[str, str]]) -> list[set[str]]:
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return groups


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]
