"""A class-based bigram language model (Brown et al., 1992) with perplexity scoring.

A word's probability is P(class | previous class) * P(word | class). Every training word has an
exact count and a class learned from its contexts, stored in a distributed vocabulary table. Only
out-of-vocabulary (OOV) words are classified by suffix.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    length,
    monotonically_increasing_id,
    posexplode,
    size,
)

from tripmart.llm.tasks import Columns, annotate, sum_arrays
from tripmart.llm.texts import (
    MEGABYTE,
    TextBatch,
    batch_slices,
    binary_array,
    to_list_array,
    sizes_to_offsets,
)
from tripmart.llm.word_blocks import tokenize, build_word_blocks
from tripmart.llm.word_classes import exchange_clustering
from tripmart.operators.checkpoints import Measured, checkpoint, checkpoint_with_metrics
from tripmart.operators.joins import lookup

# Additive smoothing for every word, plus one extra entry that represents all OOV words.
_PSEUDO_COUNT = 0.5
_SUFFIX_BUCKETS = 509
_LONGEST_CACHED_WORD = 32
_BATCH_BYTES = 2 * MEGABYTE


@dataclass(frozen=True)
class FrequentWords:
    """Vocabulary cached in each task: the end token, then words by descending frequency."""

    words: pa.Array
    counts: np.ndarray
    classes: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """Model fitted by `train_class_model`. `vocabulary` has columns `word`, `n` and `word_class`."""

    vocabulary: Measured
    tokens: int
    frequent: FrequentWords
    ending_classes: np.ndarray
    class_bigrams: np.ndarray
    class_words: np.ndarray

    def transitions(self) -> np.ndarray:
        """Return the class transition probabilities with Witten-Bell smoothing."""
        totals = self.class_bigrams.sum(axis=1, keepdims=True)
        num_successors = np.maximum(
            (self.class_bigrams > 0).sum(axis=1, keepdims=True), 1
        )
        unigram_probs = (totals.T + 1) / (totals + 1).sum()
        return (self.class_bigrams + num_successors * unigram_probs) / (
            totals + num_successors
        )

    def emission_totals(self) -> np.ndarray:
        """Return the per-class denominator of the smoothed emission probabilities."""
        return self.class_bigrams.sum(axis=1) + _PSEUDO_COUNT * (self.class_words + 1)

    def unseen_classes(self, words: pa.Array) -> np.ndarray:
        """Return each word's fallback class, used if it is out of vocabulary."""
        return _classify_unseen_words(words, self.ending_classes)


def train_class_model(
    docs: DataFrame,
    classes: int = 48,
    passes: int = 8,
    cached_words: int = 200_000,
    block_bytes: int = 10 * MEGABYTE,
) -> ClassModel:
    """Count all tokens and bigrams in `docs` and assign word classes by exchange clustering.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token; a null
    or empty text has only the end token. Words are partitioned into one block per `block_bytes`
    of text. `cached_words` limits the number of words sent to each task and does not affect
    scores.
    """
    texts = docs.select(col("text").cast("binary"))
    total_bytes = texts.selectExpr("sum(length(text))").first()[0] or 0
    blocks = build_word_blocks(texts, total_bytes // block_bytes + 1)
    words, class_bigrams = exchange_clustering(blocks, classes, passes)
    vocabulary, metrics = checkpoint_with_metrics(words, in_loop=True, tokens="sum(n)")

    def count_suffixes(batch: pa.RecordBatch) -> np.ndarray:
        flat_indices = (
            _hash_suffixes(batch["word"]) * classes + batch["word_class"].to_numpy()
        )
        return np.bincount(flat_indices, minlength=_SUFFIX_BUCKETS * classes)

    suffix_counts = sum_arrays(
        vocabulary.df, count_suffixes, _SUFFIX_BUCKETS * classes
    ).reshape(-1, classes)
    # An OOV word is assigned the class with the most words in its suffix bucket.
    suffix_classes = 1 + suffix_counts[:, 1:].argmax(axis=1)
    frequent = _collect_frequent_words(vocabulary.df, cached_words)
    num_tokens = metrics["tokens"] or 0
    return ClassModel(
        vocabulary,
        num_tokens,
        frequent,
        suffix_classes,
        class_bigrams,
        suffix_counts.sum(axis=0),
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return the `doc_id`, log10 probability and perplexity for each row of `docs`.

    `score` and `perplexity` come from the class model; `unigram_score` is a smoothed unigram
    baseline. `n_known` counts how many of the `n_tokens` were seen in training. IDs may be null
    or duplicated, and a model trained on an empty corpus still gives finite scores.

    Frequent words are looked up in a task-local cache. Only the remaining words are joined to the
    vocabulary for their counts and classes, which avoids skew from the hottest join keys.
    """
    transition_scores = np.log10(model.transitions() / model.emission_totals())
    score_fn = partial(
        _score_batch,
        words=model.frequent,
        endings=model.ending_classes,
        classes=len(transition_scores),
    )

    def score_transitions(paths: pa.Array, overrides: pa.Array) -> pa.Array:
        slices = batch_slices(paths, MEGABYTE)
        return pa.array(
            np.concatenate(
                [
                    _sum_transition_scores(paths[s], overrides[s], transition_scores)
                    for s in slices
                ]
            )
        )

    schema = "n_tokens long, path binary, weight double, rare array<binary>"
    scored = annotate(
        docs.select("doc_id", "text"), score_fn, schema, batch_bytes=_BATCH_BYTES
    )
    with_row_ids = scored.drop("text").withColumn("row", monotonically_increasing_id())
    partial_scores = checkpoint(
        with_row_ids.withColumn("n_rare", size("rare")), in_loop=True
    )

    rare_words = partial_scores.select("row", posexplode("rare").alias("place", "word"))
    corrections = (
        lookup(rare_words, model.vocabulary, "word", "inner")
        .groupBy("row")
        .agg(
            expr("collect_list(struct(place, word_class)) AS found"),
            expr(f"sum(log10(n / {_PSEUDO_COUNT}D + 1)) AS gain"),
        )
    )
    smoothed_total = model.tokens + _PSEUDO_COUNT * (model.vocabulary.rows + 1)
    return (
        partial_scores.join(corrections, "row", "left")
        .withColumn("steps", arrow_udf(score_transitions, "double")("path", "found"))
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - n_rare + coalesce(array_size(found), 0) AS n_known",
            f"weight + coalesce(gain, 0) - n_tokens * log10({smoothed_total}D) AS unigram_score",
            "weight + coalesce(gain, 0) + steps AS score",
        )
        .withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
    )


def _collect_frequent_words(vocabulary: DataFrame, max_words: int) -> FrequentWords:
    short_words = vocabulary.filter(f"length(word) <= {_LONGEST_CACHED_WORD}")
    # A log2 histogram of counts gives a lower bound on the counts of the most frequent words.
    histogram = sorted(
        short_words.groupBy(expr("floor(log2(n))")).count().collect(), reverse=True
    )
    limit_reached = np.cumsum([num_words for _, num_words in histogram]) >= max_words
    min_count = (
        2 ** histogram[np.argmax(limit_reached)][0] if limit_reached.any() else 0
    )
    top_words = (
        short_words.filter(f"n >= {min_count} OR length(word) = 0")
        .orderBy(length("word") > 0, desc("n"), "word")
        .limit(max_words)
        .toArrow()
    )
    words = top_words["word"].combine_chunks()
    counts = top_words["n"].to_numpy()
    return FrequentWords(words, counts, top_words["word_class"].to_numpy())


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word into a suffix bucket."""
    texts = TextBatch(words)
    last_pos = texts.offsets[1:] - 2
    return (
        texts.data.take(last_pos - 1, mode="wrap").astype(int) * 256
        + texts.data[last_pos]
    ) % _SUFFIX_BUCKETS


def _classify_unseen_words(words: pa.Array, endings: np.ndarray) -> np.ndarray:
    return np.where(
        pc.binary_length(words).to_numpy() > 0, endings[_hash_suffixes(words)], 0
    )


def _score_batch(
    column: pa.Array, words: FrequentWords, endings: np.ndarray, classes: int
) -> Columns:
    """Compute partial scores, treating all `rare` words (those not cached in the task) as OOV.

    `path` holds the class ID of each token, offset by `classes` to flag rare words.
    """
    lengths, token_ids, vocabulary = tokenize(column)
    cache_indices = pc.index_in(vocabulary, words.words).fill_null(-1).to_numpy()
    log_counts = np.log10(np.append(words.counts, 0)[cache_indices] + _PSEUDO_COUNT)
    fallback_classes = classes + _classify_unseen_words(vocabulary, endings)
    word_classes = np.where(
        cache_indices < 0, fallback_classes, np.append(words.classes, 0)[cache_indices]
    )
    path = word_classes.astype(np.min_scalar_type(2 * classes))[token_ids]
    row_ids = np.repeat(np.arange(len(column)), lengths)
    rare_positions = np.flatnonzero(path >= classes)
    return {
        "n_tokens": lengths,
        "path": binary_array(path, sizes_to_offsets(lengths) * path.itemsize),
        "weight": np.bincount(row_ids, log_counts[token_ids]),
        "rare": to_list_array(
            vocabulary.take(token_ids[rare_positions]),
            row_ids[rare_positions],
            len(column),
        ),
    }


def _sum_transition_scores(
    paths: pa.Array, overrides: pa.Array, scores: np.ndarray
) -> np.ndarray:
    """Sum the transition scores along each path after applying class `overrides` to rare words."""
    classes = len(scores)
    dtype = np.min_scalar_type(2 * len(scores))
    path = np.frombuffer(b"".join(paths.to_pylist()), dtype)
    lengths = pc.binary_length(paths).to_numpy() // dtype.itemsize
    rare_positions = np.flatnonzero(path >= classes)
    path = path % classes
    row_offsets = np.searchsorted(rare_positions, sizes_to_offsets(lengths)[:-1])
    row_offsets = np.repeat(
        row_offsets, pc.list_value_length(overrides).fill_null(0).to_numpy()
    )
    rare_indices, known_classes = (
        field.to_numpy() for field in overrides.flatten().flatten()
    )
    path[rare_positions[row_offsets + rare_indices]] = known_classes
    return np.bincount(
        np.repeat(np.arange(len(paths)), lengths), scores[np.roll(path, 1), path]
    )
