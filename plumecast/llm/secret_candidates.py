"""Candidate detection and feature extraction for the secret classifier. Runs on the executors."""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise, product
from math import log2
from typing import NamedTuple

import ahocorasick

CONTEXT_CHARS = 48
MIN_WORD_LETTERS = 4

# Keywords that suggest whether a nearby string is a secret, a harmless value or a placeholder.
SECRET_WORDS = "passw(?:or)?d|passphrase|pwd|secret|token|credentials?|auth(?:orization)?|bearer|key"
HARMLESS_WORDS = r"\b(?:commit|revision|sha\d*|md5|checksum|digest|hash|etag|integrity|uuid|guid|id|version|base64|public)\b"
EXAMPLE_WORDS = (
    r"example|sample|dummy|placeholder|fake|changeme|redacted|your|xxxx|\*\*\*\*"
)

# Documented key prefixes of some major services.
ISSUER_PREFIXES = (
    "AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|hf_|eyJ"
)

ASSIGNMENT_PATTERN = r"""["']?[ \t]{0,3}(?::=|=>|[=:])[ \t]{0,3}["']?"""
ASSIGNED_TO_SECRET = rf"(?i)(?:{SECRET_WORDS}){ASSIGNMENT_PATTERN}$"
URL_USER = r"://[^\s:/@]+:$"

# Pairs of (pattern, required preceding context or None). Earlier patterns take precedence when matches overlap.
PATTERNS = (
    (r"PRIVATE KEY-----\s*((?:[A-Za-z0-9+/=]|\\n|\s+(?=[A-Za-z0-9+/=])){32,})", None),
    (r"://[^\s:/@]{1,32}:([^\s@/]{3,})@", None),
    (
        r"""[=:][=>]?[ \t]{0,3}["']?(?=([^\s"',;&)]{6,}))(?![Bb]earer\s)""",
        ASSIGNED_TO_SECRET,
    ),
    (
        r"(?<![\w+/-])(?=[A-Za-z0-9+/_-]{16})(?![A-Z]?[a-z]++(?![A-Z0-9+/_-]))([\w+/-]+(?:\.[\w-]{10,})*={0,2})",
        None,
    ),
)

NEIGHBOUR_CUES = (
    ASSIGNED_TO_SECRET,
    rf"(?i)(?:{SECRET_WORDS})\W*(?:is\W+)?$",
    rf"(?i){SECRET_WORDS}",
    rf"(?i){HARMLESS_WORDS}\W*(?:key\W*)?$",
    rf"{ASSIGNMENT_PATTERN}$",
    URL_USER,
    r"://\S*$",
)
PATH_CUES = (
    r"(?i)test|fixture|mock|example|sample|\bdocs?\b|readme|\.md$",
    r"(?i)vendor|node_modules|lock\b|\.min\.|\.sum$|\.svg$",
    r"(?i)\.env|config|settings|secret|credential|deploy|\.pem$|\.ya?ml$|\.properties$",
)

CHARACTER_CLASSES = "aA0-"


class Candidate(NamedTuple):
    """A potential secret with its character offset and surrounding context."""

    start: int
    value: str
    before: str
    after: str


def find_candidates(text: str) -> list[Candidate]:
    """Find private keys, passwords in URLs, values assigned to secret names, and long tokens other than plain words."""
    candidates, covered = [], None
    for pattern, context_pattern in PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            covered = covered or bytearray(len(text))
            if covered.find(1, start, end) < 0 and (
                not context_pattern or re.search(context_pattern, before)
            ):
                covered[start:end] = b"\1" * (end - start)
                candidates.append(
                    Candidate(start, match[1], before, text[end : end + CONTEXT_CHARS])
                )
    return sorted(candidates)


class Featurizer:
    """Extracts a candidate's features: length, character transitions, dictionary coverage, path and context words."""

    def __init__(self, dictionary: Iterable[str]):
        self._words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            self._words.add_word(word)
        self._words.make_automaton()

    def __call__(self, value: str, before: str, after: str, path: str) -> list[float]:
        length = max(len(value), 1)
        char_classes = [
            "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-"
            for c in value
        ]
        transitions = Counter(pairwise(char_classes))
        codepoint_deltas = Counter(
            ord(second) - ord(first) for first, second in pairwise(value)
        )
        entropy = -sum(n / length * log2(n / length) for n in Counter(value).values())
        normalized_before = before.replace("_", " ")
        return [
            length,
            *(
                transitions[pair] / length
                for pair in product(CHARACTER_CLASSES, repeat=2)
            ),
            (codepoint_deltas[0] + codepoint_deltas[1]) / length,
            entropy / log2(min(length, 64) + 1),
            sum(c in "aeiou" for c in value.lower()) / length,
            bool(re.fullmatch("[0-9a-fA-F-]+", value)),
            self.coverage(value),
            bool(re.search(f"(?i){EXAMPLE_WORDS}|^[$<{{%[]", value)),
            bool(re.match(ISSUER_PREFIXES, value)),
            *(
                bool(re.search(pattern, normalized_before))
                for pattern in NEIGHBOUR_CUES
            ),
            bool(re.match(r"\.\w|[(/@]", after)),
            bool(re.search(f"(?i){SECRET_WORDS}", after)),
            *(bool(re.search(pattern, path)) for pattern in PATH_CUES),
        ]

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        matches = self._words.iter(value.lower()) if len(self._words) else ()
        return len(
            {pos for end, size in matches for pos in range(end - size, end)}
        ) / max(len(value), 1)
