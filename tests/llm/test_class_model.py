"""Test class model scores against reference counts, and clustering against known word classes."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
)
from tripmart.llm.class_model import score_texts, train_class_model
from tripmart.llm.queries import class_model_scores
from tripmart.llm.word_blocks import (
    FOLLOWING,
    PRECEDING,
    _count_contexts,
    _merge_block_counts,
    unpack_arrays,
)
from tripmart.llm.word_classes import class_gains, log_likelihood


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def get_word_classes(model, words):
    class_by_word = {
        bytes(row.word): row.word_class for row in model.vocabulary.df.collect()
    }
    oov_classes = model.unseen_classes(pa.array(words, pa.binary())).tolist()
    return [
        class_by_word.get(word, oov_class)
        for word, oov_class in zip(words, oov_classes)
    ]


def bigram_counts(sequence, size):
    counts = np.zeros((size, size))
    np.add.at(counts, (np.roll(sequence, 1), sequence), 1)
    return counts


def test_scores_match_reference(spark, either_plan):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 60, 150) for seed in range(40)),
    ]
    texts = [*train_texts, random_text(-1, 50_000), "never seen words"]
    docs = make_documents(spark, train_texts)
    model = train_class_model(docs, 6, passes=2, cached_words=30, block_bytes=4000)

    train_tokens = [token for text in train_texts for token in tokenize(text)]
    word_counts = Counter(train_tokens)
    classes = get_word_classes(model, train_tokens)
    class_bigrams = Counter(zip([0, *classes], classes))
    class_counts = Counter(classes)
    class_vocab_sizes = Counter(get_word_classes(model, list(word_counts)))
    transitions = model.transitions()
    assert {
        bigram: model.class_bigrams[bigram] for bigram in class_bigrams
    } == class_bigrams
    assert transitions.sum(axis=1) == pytest.approx(1) and transitions.min() > 0

    for text, row in zip(
        texts,
        collect_sorted_by_id(score_texts(make_documents(spark, texts), model)),
        strict=True,
    ):
        tokens = tokenize(text)
        class_ids, smoothed_counts = get_word_classes(model, tokens), [
            word_counts[token] + 0.5 for token in tokens
        ]
        unigram_score = sum(
            math.log10(c / (len(train_tokens) + 0.5 * (len(word_counts) + 1)))
            for c in smoothed_counts
        )
        score = sum(
            math.log10(
                transitions[a, b]
                * c
                / (class_counts[b] + 0.5 * (class_vocab_sizes[b] + 1))
            )
            for a, b, c in zip([0, *class_ids], class_ids, smoothed_counts)
        )
        n_known = sum(c > 1 for c in smoothed_counts)
        perplexity = 10 ** (-score / len(tokens))
        assert row[1:] == pytest.approx(
            (len(tokens), n_known, unigram_score, score, perplexity)
        )


def test_exchange_clustering_recovers_parts_of_speech(spark):
    rng = random.Random(0)
    pos_groups = [
        [f"{pos}{i}" for i in range(8)] for pos in ("article", "noun", "verb")
    ]
    texts = [
        " ".join(rng.choice(group) for group in pos_groups * 3) for _ in range(300)
    ]
    model = train_class_model(make_documents(spark, texts), classes=4)
    pos_classes = [
        set(get_word_classes(model, [word.encode() for word in group]))
        for group in pos_groups
    ]
    assert sorted(map(sorted, pos_classes)) == [[1], [2], [3]]

    reversed_text = " ".join(reversed(texts[0].split()))
    original_row, reversed_row = collect_sorted_by_id(
        score_texts(make_documents(spark, [texts[0], reversed_text]), model)
    )
    assert original_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert original_row.perplexity < 10 < 100 < reversed_row.perplexity


def test_converged_clustering_is_local_optimum(spark):
    token_ids = np.random.default_rng(0).integers(10, size=300)
    # Word 0 is the end token, so rotate the sequence to end with it.
    rotated_ids = np.roll(token_ids, -1 - np.flatnonzero(token_ids == 0)[-1])
    texts = " ".join(map(str, rotated_ids)).split("0")[:-1]
    model = train_class_model(make_documents(spark, texts), classes=4, passes=10)
    assignments = np.array(
        get_word_classes(model, [b"", *(b"%d" % word for word in range(1, 10))])
    )
    counts = model.class_bigrams
    assert (counts == bigram_counts(assignments[token_ids], 4)).all()
    for word_idx, class_idx in np.ndindex(9, 3):
        new_assignments = assignments.copy()
        new_counts = np.zeros((4, 4))
        new_assignments[word_idx + 1] = class_idx + 1
        np.add.at(
            new_counts,
            (new_assignments[np.roll(token_ids, 1)], new_assignments[token_ids]),
            1,
        )
        assert log_likelihood(new_counts) <= log_likelihood(counts) + 1e-9


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{pos}{i}ing" for i in range(6000)] for pos in ("noun", "verb"))
    texts = [f"the {noun} is {verb}" for noun, verb in zip(nouns, verbs)]
    model = train_class_model(make_documents(spark, texts), passes=4, cached_words=30)
    swapped = [f"the {verb} is {noun}" for noun, verb in zip(nouns, verbs)]
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_texts(make_documents(spark, texts + swapped), model)
        )
    ]
    assert min(scores[: len(texts)]) > max(scores[len(texts) :]) + 1


def test_blocks_contain_all_bigrams_with_words_deduplicated_per_batch():
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 5000, 600),
        "again " * 70_000,
        random_text(1, 5000, 600),
    ]
    partials_by_block = {}
    for batch in (texts[:-1], texts[-1:]):
        (batch_counts,) = _count_contexts(pa.record_batch({"text": batch}), 3)
        for block, partial_counts in zip(
            batch_counts["block"], batch_counts["counted"]
        ):
            partials_by_block.setdefault(block, []).append(partial_counts)
            for name in ("word", "neighbour"):
                assert set(
                    Counter(unpack_arrays(partial_counts)[name].to_pylist()).values()
                ) == {1}

    actual = {FOLLOWING: {}, PRECEDING: {}}
    for block, partials in partials_by_block.items():
        (row,) = _merge_block_counts(
            pa.table({"block": [block] * len(partials), "counted": partials}), 3
        ).to_pylist()
        words = [
            w
            for request in row["requests"]
            for w in unpack_arrays(request["words"])["word"].to_pylist()
        ]
        sizes, neighbours, counts = (
            array.to_pylist() for array in unpack_arrays(row["contexts"]).values()
        )
        for slot, neighbour_idx, n in zip(
            np.repeat(range(len(sizes)), sizes), neighbours, counts
        ):
            direction, word_idx = divmod(slot, row["size"])
            actual[direction][words[word_idx], words[neighbour_idx]] = n
    tokens = [token for text in texts for token in tokenize(text)]
    assert actual[FOLLOWING] == Counter(zip([b"", *tokens], tokens))
    assert actual[PRECEDING] == Counter(zip(tokens, [b"", *tokens]))


def test_class_gains_match_recomputed_log_likelihood():
    rng = np.random.default_rng(1)
    token_ids = rng.zipf(1.3, 400) % 30
    assignments = rng.integers(5, size=30)
    word_bigrams = bigram_counts(token_ids, 30)
    class_bigrams = bigram_counts(assignments[token_ids], 5)
    off_diag = word_bigrams - np.diag(word_bigrams.diagonal())
    one_hot = np.eye(5)[assignments]
    gains = class_gains(
        class_bigrams,
        assignments,
        off_diag @ one_hot,
        off_diag.T @ one_hot,
        word_bigrams.diagonal(),
    )
    for word_id, target_class in np.ndindex(30, 5):
        new_assignments = np.where(np.arange(30) == word_id, target_class, assignments)
        delta = log_likelihood(
            bigram_counts(new_assignments[token_ids], 5)
        ) - log_likelihood(class_bigrams)
        assert gains[word_id, target_class] - gains[
            word_id, assignments[word_id]
        ] == pytest.approx(delta, abs=1e-9)


def test_model_trained_on_empty_corpus_gives_finite_scores(spark):
    model = train_class_model(make_documents(spark, []), passes=1)
    for row in score_texts(make_documents(spark, [None, "a b"]), model).collect():
        assert row.n_known == 0 and -math.inf < row.score <= 0


def test_class_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = class_model_scores(spark, medium_dir).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )
