"""Labelling functions (voters) for toxicity. Each one either flags a text or abstains."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlgauge.llm.terms import find_terms

# Common abusive English words, by category.
LEXICONS = {
    "insults": "clown coward creep cretin fool freak idiot imbecile jerk loser moron".split(),
    "belittling": "brainless dumb idiotic ignorant pathetic stupid ugly useless worthless".split(),
    "contempt": (
        "disgusting filth filthy parasite repulsive scum subhuman trash vermin vile".split()
    ),
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucking shit wanker".split(),
}

# Regular expressions for abusive phrases, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a waste of|so damn)\b",
    "hostile_command": r"(?i)\b(?:shut up|get lost|drop dead|go to hell|kill yourself)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will) (?:beat|destroy|find|hurt|kill) you\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole)",
}

N_MINED_VOTERS = 6

# Vote pattern counts are collected to the driver, which takes up to 2**MAX_VOTERS rows.
MAX_VOTERS = 20


@dataclass(frozen=True)
class LabellingFunctions:
    """Lexicon and regex voters. A lexicon flags any text that contains one of its terms.

    ``mined`` terms come from labelled texts and cover other languages and slang. The words they
    match are hash-partitioned across several voters, so more matching words yield more votes.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    mined: Sequence[str] = ()

    def __post_init__(self) -> None:
        if len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"at most {MAX_VOTERS} voters are allowed, mined ones included"
            )

    @property
    def names(self) -> list[str]:
        mined_names = [f"mined_{i}" for i in range(N_MINED_VOTERS)]
        return [*mined_names, *self.lexicons, *self.patterns]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of whether each voter (column) flags each text (row)."""
        terms = sorted(set(self.mined).union(*self.lexicons.values()))
        hits = find_terms(texts, terms)
        is_mined = np.isin(terms, self.mined)[hits.terms]
        buckets = hits.word_hashes % N_MINED_VOTERS
        masks = [is_mined & (buckets == i) for i in range(N_MINED_VOTERS)]
        masks += [
            np.isin(terms, lexicon)[hits.terms] for lexicon in self.lexicons.values()
        ]

        votes = [
            np.bincount(hits.texts[mask], minlength=len(texts)) > 0 for mask in masks
        ]
        return np.column_stack([*votes, self.match_patterns(texts)])

    def match_patterns(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of whether each pattern (column) occurs in each text (row)."""
        matches = np.zeros((len(texts), len(self.patterns)), bool)
        for i, pattern in enumerate(self.patterns.values()):
            is_match = pc.match_substring_regex(texts, pattern).fill_null(False)
            matches[:, i] = is_match.to_numpy(zero_copy_only=False)
        return matches
