"""Topic definitions: the page filters and relevance terms for a study."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The index subset of successfully fetched pages, as opposed to redirects, errors and robots.txt.
FETCHED_SUBSET = "warc"


@dataclass(frozen=True)
class Topic:
    """A page filter and the terms to count in matching pages. All terms are matched literally.

    Attributes:
        tlds: allowed top-level domains, matched exactly. An empty list selects nothing.
        url_terms: substrings that a page's URL must contain.
        text_terms: case-insensitive terms whose occurrences make a text relevant.
        any_url_term: match if any URL term is present; by default all are required.
        match_case: match URL terms case-sensitively; by default case is ignored.
    """

    tlds: Sequence[str] = ("uk",)
    url_terms: Sequence[str] = ("covid", "/news/")
    text_terms: Sequence[str] = ("coronavirus", "covid")
    any_url_term: bool = False
    match_case: bool = False

    def __post_init__(self) -> None:
        for name in ("tlds", "url_terms", "text_terms"):
            if isinstance(getattr(self, name), str):
                raise TypeError(f"{name} must be a list of strings, not one string")

    @property
    def counted_terms(self) -> list[str]:
        """The distinct, lowercased, non-empty text terms."""
        return list(dict.fromkeys(term.lower() for term in self.text_terms if term))

    def matches_url(self, url: Column) -> Column:
        """Return a predicate that tests ``url`` against the URL terms."""
        if self.match_case:
            conditions = [url.contains(term) for term in self.url_terms]
        else:
            conditions = [
                F.lower(url).contains(term.lower()) for term in self.url_terms
            ]
        if self.any_url_term:
            return reduce(operator.or_, conditions, F.lit(False))
        return reduce(operator.and_, conditions, F.lit(True))

    def in_domains(self) -> Column:
        """Return a predicate for fetched pages in an allowed TLD. It is pushed down to Parquet."""
        return (F.col("subset") == FETCHED_SUBSET) & F.col("url_host_tld").isin(
            list(self.tlds)
        )

    def selects(self) -> Column:
        """Return a predicate for index rows that belong to the topic."""
        return self.in_domains() & self.matches_url(F.col("url"))


UK_COVID_NEWS = Topic()

# Broad filter for exploring the index: a case-sensitive match on any of the disease's names.
UK_DISEASE_NAMES = Topic(
    url_terms=("covid", "coronavirus", "epidemic", "pneumonia"),
    any_url_term=True,
    match_case=True,
)

# Pages whose URL misspells "coronavirus": a subset small enough for expensive language models.
UK_MISSPELT_VIRUS = Topic(url_terms=("cornavirus",), match_case=True)
