"""Detect credentials using known regex patterns and sliding-window entropy."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripmart.llm.tasks import Columns, annotate
from tripmart.llm.texts import TextBatch, byte_class, to_list_array


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a secret. `min_length` applies to its last group, or the full match if none."""

    kind: str
    pattern: str
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet and the entropy threshold, in bits per character, for flagging a window.

    A run of at least `min_length` characters that is shorter than `window` is tested as a whole.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    min_length: int = 20

    def threshold(self, length: int) -> float:
        """Return `min_bits`, scaled for short runs by the maximum entropy possible at `length`."""
        return self.min_bits * (
            math.log(length, self.window) if length < self.window else 1
        )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 24),
)
# Each threshold is two to three standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", r"[0-9A-Fa-f]", 20, 3.0),
    CharacterClass("entropy_upper", r"[0-9A-Z]", 20, 3.5),
    CharacterClass("entropy_lower", r"[0-9a-z]", 20, 3.5),
    CharacterClass("entropy_mixed", r"[0-9A-Za-z+/_-]", 24, 4.0),
)
# Known false positives: strings that can have high entropy but are not secrets.
ALLOW_LIST = (
    r"[0-9/_+-]+",  # numbers and dates
    r"[A-Z/_-]+",  # uppercase words and constants
    r"(?:[a-z/_-]|[A-Z][a-z]{2})++",  # words, paths and camelCase identifiers
    r"[/_-]?(?:(?:[A-Z]?[a-z]+|[0-9]+)[/_-]){2,}+(?:[A-Z]?[a-z]+|[0-9]+)?",  # URL paths and slugs
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r"sha(?:1|256|384|512)-.*",  # integrity checksums
    r"(?i:.*(?:example|placeholder|changeme|abcdefghij|0123456789).*)",  # placeholders, alphabets
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow: Sequence[str] = ALLOW_LIST,
    forms: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Add `secrets`, an array of each text's findings with fields `kind`, `start` and `end`.

    Offsets are in code points and `end` is exclusive. Findings are sorted by start, then by the
    order of `forms` and `classes`. Every match of a pattern in `forms` is reported in full, so an
    assignment starts at its keyword. An entropy candidate is a maximal run of one class's
    alphabet; it is reported in full if any of its windows reaches the threshold, unless it fully
    matches a pattern in `allow` or is covered by earlier findings. Null or empty text has no
    findings, and rows are scanned independently.
    """
    scan = partial(_scan_batch, forms=forms, classes=classes, allow=allow)
    return annotate(
        docs, scan, "secrets array<struct<kind: string, start: long, end: long>>"
    )


def window_entropies(candidate: bytes, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over `candidate`.

    The entropy is log2(window) - sum(c * log2(c)) / window over the character counts c. Sliding
    the window changes only two counts, so the sum is updated incrementally.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts = [0] * 256
    total = 0.0
    max_entropy = math.log2(window)
    for position, byte_in in enumerate(candidate):
        counts[byte_in] += 1
        total += terms[counts[byte_in]] - terms[counts[byte_in] - 1]
        if position >= window - 1:
            yield max_entropy - total / window
            byte_out = candidate[position - window + 1]
            total -= terms[counts[byte_out]] - terms[counts[byte_out] - 1]
            counts[byte_out] -= 1


def _scan_batch(
    column: pa.Array,
    forms: Sequence[SecretPattern],
    classes: Sequence[CharacterClass],
    allow: Sequence[str],
) -> Columns:
    texts = TextBatch(column)
    allow_regex = re.compile("|".join(f"(?:{pattern})" for pattern in allow).encode())
    covered = np.zeros(len(texts.raw), bool)
    matches = []
    for rule_id, secret_pattern in enumerate(forms):
        for start, end in _find_pattern_matches(column, texts, secret_pattern):
            matches.append((start, rule_id, end))
            covered[start:end] = True
    for rule_id, char_class in enumerate(classes, len(forms)):
        for start, end in _find_high_entropy_runs(texts, char_class, allow_regex):
            if not covered[start:end].all():
                matches.append((start, rule_id, end))
                covered[start:end] = True

    starts, rule_ids, ends = np.array(sorted(matches), np.int64).reshape(-1, 3).T
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    char_offsets = texts.characters_before()
    text_starts = char_offsets[texts.offsets[rows]]
    kinds = pa.array([rule.kind for rule in (*forms, *classes)], pa.string()).take(
        rule_ids
    )
    fields = [
        kinds,
        char_offsets[starts] - text_starts,
        char_offsets[ends] - text_starts,
    ]
    findings = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
    return {"secrets": to_list_array(findings, rows, len(texts))}


def _find_pattern_matches(
    column: pa.Array, texts: TextBatch, rule: SecretPattern
) -> Iterator[tuple[int, int]]:
    pattern = re.compile(rule.pattern.encode())
    # Prefilter with Arrow, which finds matching rows quickly but does not return match offsets.
    for row in pc.indices_nonzero(
        pc.match_substring_regex(column, rule.pattern)
    ).to_pylist():
        for match in pattern.finditer(
            texts.raw, texts.offsets[row], texts.offsets[row + 1] - 1
        ):
            start, end = match.span(pattern.groups)
            if end - start >= rule.min_length:
                yield match.span()


def _find_high_entropy_runs(
    texts: TextBatch, char_class: CharacterClass, allow_regex: re.Pattern
) -> Iterator[tuple[int, int]]:
    runs = texts.runs(texts.mask(byte_class(char_class.alphabet.encode())))
    is_long_enough = runs.ends - runs.starts >= min(
        char_class.window, char_class.min_length
    )
    for start, end in zip(
        runs.starts[is_long_enough].tolist(), runs.ends[is_long_enough].tolist()
    ):
        candidate = texts.raw[start:end]
        entropies = window_entropies(candidate, min(char_class.window, len(candidate)))
        threshold = char_class.threshold(len(candidate))
        if not allow_regex.fullmatch(candidate) and any(
            e >= threshold for e in entropies
        ):
            yield start, end
