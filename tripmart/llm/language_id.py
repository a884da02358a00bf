"""Language identification with unigram models over a public subword vocabulary.

Each language has its own distribution over the same tokens. A text's likelihood is marginalised
over all segmentations, so no tokenizer's preferred segmentation biases it towards one language.
Tokens never cross whitespace, and runs without whitespace are split every 4,096 bytes. The
likelihood therefore factorises over words, and each distinct word is scored once per batch.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, make_valid_utf8

from tripmart.llm.frames import pack_rows, hash_uniform, unpack_rows
from tripmart.llm.segmentations import Lattice, Vocabulary, split_long_words
from tripmart.llm.tasks import Columns, annotate, flat_map, sum_arrays
from tripmart.llm.texts import MEGABYTE, TextBatch, batch_slices
from tripmart.operators.checkpoints import checkpoint
from tripmart.session import task_count

UNDETERMINED = "und"
# Bounds the model size: it holds token probabilities per language and is sent to every task.
MAX_LANGUAGES = 256
_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Fraction of each language's probability mass that is spread uniformly over all tokens.
_SMOOTHING = 1e-3
_BATCH_BYTES = 8 * MEGABYTE
# Approximate size of one lattice, measured as word bytes times languages.
_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModels:
    """A log prior and a column of token log probabilities for each language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_models(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    docs_per_language: int = 4000,
    iterations: int = 3,
) -> LanguageModels:
    """Fit token probabilities to `text` and `lang` by expectation maximisation.

    Each language is trained on up to roughly `docs_per_language` texts, sampled by content hash;
    the priors use the unsampled counts. Rows with a null language are ignored. The vocabulary is
    fixed and defaults to the multilingual rank file in the `TOKENIZER_DIR` directory.
    """
    if vocabulary is None:
        path = Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
        vocabulary = Vocabulary.from_rank_file(path)
    labelled = docs.selectExpr("text", "string(lang) AS lang").filter(
        "lang IS NOT NULL"
    )
    counts_by_language = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts_by_language) > MAX_LANGUAGES:
        raise ValueError(f"lang must have at most {MAX_LANGUAGES} different values")
    languages = sorted(counts_by_language)
    counts = [counts_by_language[language] for language in languages]
    weights = np.full(
        (vocabulary.size, len(languages)), -np.log(vocabulary.size), np.float32
    )
    if not languages:
        return LanguageModels(vocabulary, languages, np.zeros(0), weights)

    language_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample = labelled.filter(
        hash_uniform("text") * lit(counts)[language_id] < docs_per_language
    )
    texts = sample.select(
        make_valid_utf8("text").alias("text"), language_id.alias("language")
    )
    word_counts = checkpoint(
        flat_map(texts, _count_words, "word string, language int, n long", _BATCH_BYTES)
        .groupBy("word", "language")
        .agg(expr("sum(n) AS n"))
        .repartition(task_count(docs.sparkSession), "word"),
        in_loop=True,
    )
    for _ in range(iterations):
        e_step = partial(_expected_piece_counts, vocabulary=vocabulary, weights=weights)
        expected_counts = sum_arrays(word_counts, e_step, weights.size).reshape(
            weights.shape
        )
        probs = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
        weights = np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(probs)).astype(
            np.float32
        )
    return LanguageModels(
        vocabulary, languages, np.log(counts) - np.log(sum(counts)), weights
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add each text's most likely language as `lang_pred`, with its posterior `score` and `fit`.

    `score` only compares the trained languages, so it can be high for text in an unseen language.
    Use `fit` to detect such text: it is the bits per byte saved relative to a uniform token
    distribution, and is negative for an unseen script or encoded data.

    Only the lowercased text is used. The prediction is `und`, with score and fit 0, if the text is
    null or has no letters, or if no languages were trained. Ties go to the language that sorts
    first. Rows are scored independently, and existing columns with these names are overwritten.
    """
    identify = partial(_identify_batch, models=models)
    schema = "lang_pred string, score double, fit double"
    return annotate(docs, identify, schema, make_valid_utf8("text"), _BATCH_BYTES)


def filter_identified(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.65,
    min_fit: float = -1.0,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `identify_languages` assigns a trained language.

    Also drops rows whose prediction is ambiguous (below `min_score`) or fits poorly (below
    `min_fit`). Null and empty texts are always dropped, and duplicate rows get the same outcome.
    """
    predictions = identify_languages(pack_rows(docs, text=col("text")), models)
    is_confident = f"score >= {min_score} AND fit >= {min_fit}"
    return unpack_rows(
        predictions.filter(f"lang_pred != '{UNDETERMINED}' AND {is_confident}")
    )


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and ID, and the lowercased, space-prefixed distinct words."""
    spans, values = TextBatch(column, lower=True).words()
    encoded = values.dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    return (
        spans.rows,
        encoded.indices.to_numpy(),
        pc.binary_join_element_wise("", lowercased, " "),
    )


def _count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    rows, word_ids, distinct_words = _tokenize(batch["text"])
    keys = (
        word_ids.astype(np.int64) * MAX_LANGUAGES + batch["language"].to_numpy()[rows]
    )
    keys, counts = np.unique(keys, return_counts=True)
    word_ids, language_ids = np.divmod(keys, MAX_LANGUAGES)
    yield {"word": distinct_words.take(word_ids), "language": language_ids, "n": counts}


def _expected_piece_counts(
    batch: pa.RecordBatch, vocabulary: Vocabulary, weights: np.ndarray
) -> np.ndarray:
    """Compute the expected token counts per language for a batch of words (the E-step)."""
    expected_counts = np.zeros(weights.size)
    chunk_rows, chunks = split_long_words(batch["word"])
    for batch_slice in batch_slices(chunks, _LATTICE_CELLS):
        lattice = Lattice(chunks[batch_slice], vocabulary)
        rows = chunk_rows[batch_slice][lattice.words]
        flat_indices = (
            lattice.pieces * weights.shape[1] + batch["language"].to_numpy()[rows]
        )
        posteriors = lattice.posteriors(weights.ravel()[flat_indices])
        np.add.at(
            expected_counts, flat_indices, posteriors * batch["n"].to_numpy()[rows]
        )
    return expected_counts


def _identify_batch(column: pa.Array, models: LanguageModels) -> Columns:
    if not models.languages:
        zeros = np.zeros(len(column))
        return {"lang_pred": [UNDETERMINED] * len(column), "score": zeros, "fit": zeros}
    log_ratios, byte_counts = _log_likelihood_ratios(column, models)
    log_joint = log_ratios + models.log_priors
    best = log_joint.argmax(axis=1)
    posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    fit_scores = (
        log_ratios[np.arange(len(column)), best]
        / np.log(2)
        / np.maximum(byte_counts, 1)
    )

    has_letter = pc.match_substring_regex(column.cast(pa.string()), r"\p{L}").fill_null(
        False
    )
    return {
        "lang_pred": pc.if_else(
            has_letter, pa.array(models.languages).take(best), UNDETERMINED
        ),
        "score": pc.if_else(has_letter, posteriors, 0.0),
        "fit": pc.if_else(has_letter, fit_scores, 0.0),
    }


def _log_likelihood_ratios(
    column: pa.Array, models: LanguageModels
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-language log-likelihood ratio to a uniform model, and bytes scored."""
    rows, word_ids, distinct_words = _tokenize(column)
    chunk_word_ids, chunks = split_long_words(distinct_words)
    uniform_log_prob = -np.log(models.vocabulary.size)
    log_probs = np.pad(
        models.log_probabilities, ((0, 0), (0, 1)), constant_values=uniform_log_prob
    )
    word_ratios = np.zeros((len(models.languages), len(distinct_words)), np.float32)
    for batch_slice in batch_slices(chunks, _LATTICE_CELLS // log_probs.shape[1]):
        lattice = Lattice(chunks[batch_slice], models.vocabulary)
        scores = lattice.log_likelihoods(log_probs.take(lattice.pieces, axis=0))
        np.add.at(
            word_ratios.T,
            chunk_word_ids[batch_slice],
            (scores[:, :-1] - scores[:, -1:]).astype(np.float32),
        )

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values[word_ids], len(column))

    log_ratios = np.column_stack([sum_by_text(values) for values in word_ratios])
    return log_ratios, sum_by_text(pc.binary_length(distinct_words).to_numpy())
