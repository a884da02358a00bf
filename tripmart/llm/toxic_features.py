"""Supervised lexicon learning and dense feature extraction for the toxicity classifier."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max

from tripmart.functions.sql import sum_columns
from tripmart.llm.tasks import Columns, flat_map
from tripmart.llm.texts import (
    MEGABYTE,
    NOT_SPACE,
    TextBatch,
    binary_array,
    byte_class,
    change_mask,
    sizes_to_offsets,
)

FOLDS = 5
_COUNT_COLUMNS = [
    f"{label}{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
]
# Words are truncated to these prefix lengths so that the lexicon covers inflected forms.
_STEM_LENGTHS = (4, 5, 6, 7, 24)
# Density features are computed for the words whose weight exceeds each threshold.
_WEIGHT_THRESHOLDS = (0.1, 0.3, 0.5, 0.7)
# The z-score of the confidence interval whose lower bound determines a term's weight.
_STANDARD_ERRORS = 2.0
_PROXIMITY_WINDOW = 3
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = """you your yours yourself yourselves youre u ur
    du dich dir dein deine euch  tu toi te vous votre  usted ustedes vosotros tú ti""".split()
# Maps leetspeak digits and symbols back to letters.
_LEET_TRANSLATION = bytes.maketrans(b"013457@$!", b"oieastasi")
_UNICODE_PUNCTUATION = "¡¿«»‹›„“”‘’…–—"

_LETTER = byte_class(rb"[A-Za-z\x80-\xFF]")
_UPPERCASE = byte_class(rb"[A-Z]")
_LEET_CHARS = byte_class(rb"[013457@$!]")
_OBFUSCATION_CHARS = byte_class(rb"[0-9@$!*#%._]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_EMPHASIS_MARKS = byte_class(rb"[!?]")


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights in [0, 1]. Row `f` holds out fold `f`; the last row uses all folds."""

    terms: pa.Array
    weights: np.ndarray


def learn_lexicon(sample: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Learn the `max_terms` stems most indicative of toxicity from (`text`, `toxic`, `fold`) rows.

    A stem's weight is the Wilson lower bound on the toxic rate of the texts that contain it,
    rescaled so that `base_rate` maps to 0 and a rate of 1 maps to 1.
    """
    schema = ", ".join(["term string", *(f"{name} int" for name in _COUNT_COLUMNS)])
    counts = flat_map(
        sample.select("text", "toxic", "fold"), _count_terms, schema, 2 * MEGABYTE
    )

    def weight_sql(held_out_fold: int) -> str:
        folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        clean, toxic = (
            "+".join(f"{label}{f}" for f in folds) for label in ("clean", "toxic")
        )
        total = f"({clean} + {toxic})"
        z = _STANDARD_ERRORS
        margin = (
            f"{z}D * sqrt(({toxic}) * ({clean}) / greatest({total}, 1) + {z * z / 4}D)"
        )
        lower_bound = f"({toxic} + {z * z / 2}D - {margin}) / ({total} + {z * z}D)"
        return f"greatest(0, ({lower_bound} - {base_rate}D) / {1 - base_rate}D)"

    top_terms = (
        counts.groupBy("term")
        .agg(*sum_columns(_COUNT_COLUMNS))
        .selectExpr(
            "term", f"array({', '.join(map(weight_sql, range(FOLDS + 1)))}) AS weights"
        )
        .filter(f"array_max(weights) > {_WEIGHT_THRESHOLDS[0]}")
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = pc.list_flatten(top_terms["weights"]).to_numpy().reshape(-1, FOLDS + 1).T
    return Lexicon(
        top_terms["term"].combine_chunks(),
        np.where(weights > _WEIGHT_THRESHOLDS[0], weights, 0),
    )


def dense_features(
    column: pa.Array, lexicon: Lexicon, folds: np.ndarray | None = None
) -> Columns:
    """Compute `features` for each text, using out-of-fold lexicon weights if `folds` is given."""
    texts = TextBatch(column)
    row_ids, word_ids, vocabulary = _normalize_words(texts)
    term_ids = pc.index_in(_stems(vocabulary), lexicon.terms).fill_null(-1).to_numpy()
    term_ids = term_ids.reshape(len(_STEM_LENGTHS), -1)
    weight_table = np.pad(lexicon.weights, ((0, 0), (0, 1)))
    matches = np.flatnonzero((term_ids >= 0).any(axis=0)[word_ids])
    weight_rows = FOLDS if folds is None else folds[row_ids[matches]]
    weights = weight_table[weight_rows, term_ids[:, word_ids[matches]]].max(axis=0)

    is_second_person = pc.is_in(vocabulary, pa.array(_SECOND_PERSON)).to_numpy(False)[
        word_ids
    ]
    distances = _distances_to_marked_words(
        matches, np.flatnonzero(is_second_person), row_ids
    )
    is_letter = texts.mask(_LETTER)
    is_obfuscated = (
        texts.mask(_OBFUSCATION_CHARS) & np.roll(is_letter, 1) & np.roll(is_letter, -1)
    )
    is_repeat = is_letter & ~change_mask(texts.data)
    word_counts = np.maximum(np.bincount(row_ids, minlength=len(texts)), 1)
    sizes = np.diff(texts.offsets)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids[matches], values, len(texts))

    def max_per_text(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, row_ids[matches], values)
        return maxima

    hit_counts = [sum_per_text(weights > threshold) for threshold in _WEIGHT_THRESHOLDS]
    features = [
        np.log(word_counts),
        *hit_counts,
        *(count / word_counts for count in hit_counts),
        sum_per_text(weights) / word_counts,
        max_per_text(weights),
        np.bincount(row_ids, is_second_person, len(texts)) / word_counts,
        sum_per_text(weights * (distances <= _PROXIMITY_WINDOW)) / word_counts,
        max_per_text(weights / (1 + distances)),
        texts.count(texts.mask(_UPPERCASE)) / sizes,
        texts.count(texts.mask(_PUNCTUATION)) / sizes,
        texts.count(texts.mask(_EMPHASIS_MARKS)) / word_counts,
        texts.count(is_obfuscated) / word_counts,
        texts.count(is_repeat & np.roll(is_repeat, 1)) / word_counts,
    ]
    flat = np.column_stack(features).ravel()
    return {
        "features": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(features), flat
        )
    }


def _count_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each stem's document frequency by fold and label."""
    row_ids, word_ids, vocabulary = _normalize_words(TextBatch(batch["text"]))
    stems = _stems(vocabulary).dictionary_encode()
    term_ids = stems.indices.to_numpy().astype(np.int64).reshape(len(_STEM_LENGTHS), -1)
    term_row_keys = np.sort(term_ids[:, word_ids] * len(batch) + row_ids, axis=None)
    term_ids, row_ids = np.divmod(term_row_keys[change_mask(term_row_keys)], len(batch))
    column_ids = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()).astype(
        np.int64
    )
    size = len(stems.dictionary)
    counts = np.bincount(
        column_ids[row_ids] * size + term_ids, minlength=2 * FOLDS * size
    )
    yield {
        "term": stems.dictionary,
        **dict(zip(_COUNT_COLUMNS, counts.reshape(2 * FOLDS, size))),
    }


def _normalize_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Normalize case, punctuation and leetspeak. Return row ids, word ids and the vocabulary."""
    spans = texts.runs(texts.mask(NOT_SPACE))
    is_letter = texts.mask(_LETTER)
    keep_mask = is_letter | texts.mask(_LEET_CHARS) & np.roll(is_letter, -1)
    normalized = np.frombuffer(
        texts.raw.lower().translate(_LEET_TRANSLATION), np.uint8
    )[keep_mask]
    words = binary_array(
        normalized, sizes_to_offsets(keep_mask)[np.append(spans.starts, len(keep_mask))]
    )
    encoded = words.dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    return (
        spans.rows,
        encoded.indices.to_numpy(),
        pc.utf8_trim(lowercased, _UNICODE_PUNCTUATION),
    )


def _stems(vocabulary: pa.Array) -> pa.Array:
    """Return every word's prefixes, grouped by stem length. A space marks the end of a word."""
    terminated = pc.binary_join_element_wise(vocabulary, "", " ")
    return pa.concat_arrays(
        [pc.utf8_slice_codeunits(terminated, 0, n) for n in _STEM_LENGTHS]
    )


def _distances_to_marked_words(
    words: np.ndarray, marked: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return the distance from each of `words` to the nearest marked word in the same text."""
    if not len(marked):
        return np.full(len(words), np.inf)
    next_indices = np.searchsorted(marked, words)
    nearest = marked[np.clip([next_indices - 1, next_indices], 0, len(marked) - 1)]
    return np.where(
        row_ids[nearest] == row_ids[words], abs(nearest - words), np.inf
    ).min(axis=0)
