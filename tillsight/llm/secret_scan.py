"""Detect credentials in text using regex rules and Shannon entropy.

Rules match well-known formats. In addition, every long run of one character class is a candidate,
and is reported if the entropy of any sliding window reaches the threshold for its class. Windowing
finds keys embedded in longer strings whose overall entropy is low. A run shorter than the window is
scored as a whole against a lower threshold. An allow-list suppresses high-entropy false positives.
Placeholders exclude only the text they match: the text before and after is still scored.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import log2
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillsight.llm.tasks import apply_text_udf

SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


@dataclass(frozen=True)
class SecretRule:
    """Regex rule that reports capture ``group`` of ``pattern`` if at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: flags a run of ``characters`` if any ``window`` reaches ``bits`` per character.

    A shorter run of at least ``min_length`` is scored as a single window, with the threshold scaled
    down in proportion to the maximum entropy possible at that length.
    """

    kind: str
    characters: str
    window: int
    bits: float
    min_length: int = 16

    @property
    def shortest(self) -> int:
        return min(self.min_length, self.window)

    def looks_random(self, candidate: str) -> bool:
        if len(candidate) < self.shortest:
            return False
        window = min(len(candidate), self.window)
        scale = log2(window) / log2(self.window) if window < self.window else 1
        return any(
            entropy >= scale * self.bits
            for entropy in sliding_window_entropies(candidate, window)
        )


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# About 99% of uniformly random windows in each class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, bits=2.85),
    CharacterClass("entropy_base36", "0-9A-Z", window=20, bits=3.35),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_-", window=24, bits=3.85),
)

# Known false positives. A pattern must match the entire candidate.
ALLOW_LIST = (
    # Words and short numbers, alone or joined into a path or a snake_case or kebab-case name.
    r"[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]{0,4}(?:[/_-]++|$))++",
    # camelCase identifiers.
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]{0,4}",
    # Decimal numbers.
    r"[0-9_-]+",
    # UUIDs.
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    # Short sample keys from documentation, identified by their suffix.
    r"[0-9A-Za-z]{0,24}EXAMPLE",
)

# Placeholder words and sequential letters or digits, matched anywhere in a candidate.
PLACEHOLDERS = (r"(?i)example|placeholder|changeme|abcdefghij|0123456789",)


@dataclass(frozen=True)
class Scanner:
    """Configurable secret scanner. Rule patterns must be valid in both Python's ``re`` and RE2.

    A rule's span covers only the secret by default. With ``whole_matches`` it covers the full regex
    match, which may include the variable name the secret is assigned to.
    """

    rules: tuple[SecretRule, ...] = RULES
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST
    placeholders: tuple[str, ...] = PLACEHOLDERS
    whole_matches: bool = False

    def scan(self, texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        rule_spans = set()
        for rule in self.rules:
            span_group = 0 if self.whole_matches else rule.group
            for row_idx, match in _find_matches(texts, rule.pattern):
                if len(match[rule.group]) >= rule.min_length:
                    findings[row_idx].append((rule.kind, *match.span(span_group)))
                    rule_spans.add((row_idx, match.span(rule.group)))
        for char_class in self.classes:
            for row_idx, match in _find_matches(
                texts, f"[{char_class.characters}]{{{char_class.shortest},}}"
            ):
                # Entropy over less than a full window is weak evidence, so defer to a rule match.
                if (
                    len(match[0]) < char_class.window
                    and (row_idx, match.span()) in rule_spans
                ):
                    continue
                if self._is_suspect(match[0], char_class):
                    findings[row_idx].append((char_class.kind, *match.span()))
        return pa.array(
            [sorted(spans, key=itemgetter(1)) for spans in findings],
            pa.list_(SPAN_TYPE),
        )

    def _is_suspect(self, candidate: str, char_class: CharacterClass) -> bool:
        if self._is_allowed(candidate):
            return False
        parts = [candidate]
        for pattern in self.placeholders:
            parts = [
                segment
                for part in parts
                for segment in re.split(pattern, part)
                if segment
            ]
        return any(
            char_class.looks_random(part) and not self._is_allowed(part)
            for part in parts
        )

    def _is_allowed(self, candidate: str) -> bool:
        return any(re.fullmatch(pattern, candidate) for pattern in self.allow_list)


STANDARD_SCANNER = Scanner()


def find_secrets(docs: DataFrame, scanner: Scanner = STANDARD_SCANNER) -> DataFrame:
    """Add ``secrets``: an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Spans are sorted by start, then by the scanner's order of kinds. Spans of different kinds may
    overlap, and the allow-list never suppresses a rule match. Null and empty texts have no spans.
    Each row is scanned independently, regardless of id, and empty input yields empty output.
    """
    return_type = "array<struct<kind:string,start:long,end:long>>"
    return docs.withColumn(
        "secrets", apply_text_udf(docs.sparkSession, scanner.scan, return_type)
    )


def sliding_window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield each window's Shannon entropy in bits per character, in constant time per window.

    Entropy is log2(window) - sum(c * log2(c)) / window over the character counts c, and each step
    updates only two counts.
    """
    increments = _entropy_increments(window)
    counts = Counter()
    weighted_log_sum = 0.0
    for end, incoming_char in enumerate(candidate, 1):
        weighted_log_sum += increments[counts[incoming_char]]
        counts[incoming_char] += 1
        if end >= window:
            yield log2(window) - weighted_log_sum / window
            outgoing_char = candidate[end - window]
            counts[outgoing_char] -= 1
            weighted_log_sum -= increments[counts[outgoing_char]]


@cache
def _entropy_increments(window: int) -> list[float]:
    """Precompute the increase in c * log2(c) when each count c is incremented by one."""
    return [0.0, *((c + 1) * log2(c + 1) - c * log2(c) for c in range(1, window))]


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering in Arrow so Python scans only matching texts."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in re.finditer(pattern, texts[row_idx].as_py(), re.ASCII):
            yield row_idx, match
