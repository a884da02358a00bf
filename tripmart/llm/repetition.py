"""Quality rules based on the fraction of a document covered by repeated n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from tripmart.functions.sql import first_match
from tripmart.llm.tasks import Columns, annotate
from tripmart.llm.texts import (
    HASH_BASE,
    Spans,
    TextBatch,
    byte_class,
    sizes_to_offsets,
    mix64,
)

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_NON_NEWLINE = byte_class(rb"[^\n]")
# The n-gram length used for `n_repeat_words`.
_REPEAT_WINDOW = 5
# Maximum fraction of characters in repeated n-grams, keyed by n (Rae et al., 2021, table A1).
_MAX_NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a document must meet to be kept. Shares are fractions of its word characters."""

    min_words: int = 10
    repeat_word_percent: int = 20
    line_share: float = 0.20
    ngram_shares: Mapping[int, float] = field(default_factory=_MAX_NGRAM_SHARES.copy)


def apply_repetition_rules(
    docs: DataFrame, limits: RepetitionLimits | None = None
) -> DataFrame:
    """Add repetition metrics, the first violated rule and a `kept` flag to each document.

    Words are separated by ASCII whitespace and characters are code points. The metrics are
    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
    line), `n_repeat_words` (words in 5-grams that occur more than once), and the fractions of
    `word_chars` in duplicate lines and n-grams: `dup_line_share` and `dup_<n>gram_share`.

    `base_failed` flags texts with too few words or too many repeated words; `broken_rule` is null
    if all rules pass. Null or empty text scores 0 on every metric and fails. Rows are evaluated
    independently.
    """
    limits = limits or RepetitionLimits()
    max_shares = {"dup_line_share": limits.line_share}
    max_shares |= {
        f"dup_{n}gram_share": limit for n, limit in sorted(limits.ngram_shares.items())
    }
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join(
        [*(f"{c} long" for c in count_cols), *(f"{s} double" for s in max_shares)]
    )
    base_rules = {
        "n_words": f"n_words < {limits.min_words}",
        "n_repeat_words": f"100 * n_repeat_words > {limits.repeat_word_percent} * n_words",
    }
    rules = base_rules | {
        name: f"{name} > {limit}D" for name, limit in max_shares.items()
    }
    longest = max([_REPEAT_WINDOW, *limits.ngram_shares])
    return (
        annotate(docs, partial(_compute_metrics, longest=longest), schema)
        .withColumn("base_failed", expr(" OR ".join(base_rules.values())))
        .withColumn("broken_rule", first_match(rules))
        .withColumn("kept", isnull("broken_rule"))
    )


def _compute_metrics(column: pa.Array, longest: int) -> Columns:
    texts = TextBatch(column)
    words, values = texts.words()
    char_offsets = texts.characters_before()
    cum_chars = sizes_to_offsets(char_offsets[words.ends] - char_offsets[words.starts])
    word_chars = np.diff(cum_chars[words.bounds])
    rows = words.rows

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        covered = np.bincount(
            rows[starts], cum_chars[ends] - cum_chars[starts], len(texts)
        )
        return covered / np.maximum(word_chars, 1)

    starts, ends = _repeated_lines(texts, words)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": texts.count(texts.mask(_SYMBOLS)),
        "n_dup_lines": np.bincount(rows[starts], minlength=len(texts)),
        "dup_line_share": compute_coverage(starts, ends),
    }
    for n, starts in _repeated_ngrams(words, values, longest):
        # Truncate each n-gram at the start of the next to avoid double-counting overlaps.
        ends = np.minimum(starts + n, np.append(starts[1:], len(rows)))
        metrics[f"dup_{n}gram_share"] = compute_coverage(starts, ends)
        if n == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = np.bincount(
                rows[starts], ends - starts, len(texts)
            )
    return metrics


def _repeated_lines(texts: TextBatch, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range of each non-blank line that duplicates an earlier line in its text."""
    lines, values = texts.words(_NON_NEWLINE)
    is_repeated = np.ones(len(values), bool)
    is_repeated[np.unique(_ids_within_text(lines, values), return_index=True)[1]] = (
        False
    )
    starts, ends = np.searchsorted(
        words.starts, [lines.starts[is_repeated], lines.ends[is_repeated]]
    )
    return starts[starts < ends], ends[starts < ends]


def _repeated_ngrams(
    words: Spans, values: pa.Array, longest: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n up to `longest` with the start indices of the n-grams repeated within a text.

    An n-gram's rolling hash extends that of its first n - 1 words. It can only repeat if that
    prefix does, so each iteration prunes the candidate positions for the next.
    """
    word_hashes = mix64(_ids_within_text(words, values))
    text_ends = np.repeat(words.bounds[1:], words.counts)
    starts = np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for n in range(1, longest + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + word_hashes[starts + n - 1]
        _, groups, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_repeated = counts[groups] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts


def _ids_within_text(spans: Spans, values: pa.Array) -> np.ndarray:
    """Encode each distinct (text, value) pair as a unique integer ID."""
    return spans.rows * len(values) + values.dictionary_encode().indices.to_numpy()
