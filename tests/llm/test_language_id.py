"""Test segmentation likelihoods against brute-force enumeration, and held-out language ID accuracy."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    table,
)
from tests.support.compare import rows
from tripmart.llm.language_id import (
    identify_languages,
    filter_identified,
    train_language_models,
)
from tripmart.llm.queries import language_predictions
from tripmart.llm.segmentations import Lattice, Vocabulary

PIECES = [b"ab", b"ba", b"aba", b"bbbb", b"abab"]
PIECE_IDS = {b"a": 97, b"b": 98} | {
    piece: 256 + idx for idx, piece in enumerate(PIECES)
}


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece, piece_id in PIECE_IDS.items():
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=9).map(str.encode), min_size=1, max_size=5
    )
)
def test_forward_backward_sums_over_all_segmentations(words):
    vocabulary = Vocabulary(PIECES)
    probs = np.random.default_rng(0).random(vocabulary.size)
    lattice = Lattice(pa.array(words), vocabulary)
    weights = np.log(probs)[lattice.pieces]

    likelihoods = [
        sum(probs[seg].prod() for seg in enumerate_segmentations(w)) for w in words
    ]
    expected_counts = 0 * probs
    for word, likelihood in zip(words, likelihoods):
        for seg in enumerate_segmentations(word):
            np.add.at(expected_counts, seg, probs[seg].prod() / likelihood)
    np.testing.assert_allclose(np.exp(lattice.log_likelihoods(weights)), likelihoods)
    actual_counts = np.bincount(
        lattice.pieces, lattice.posteriors(weights), vocabulary.size
    )
    np.testing.assert_allclose(actual_counts, expected_counts)


@pytest.fixture(scope="module")
def models(spark):
    train_rows = [(1, "abab aba ba", "xx"), (2, "üü öü ö", "yy"), (3, "zzz", None)]
    return train_language_models(table(spark, train_rows), Vocabulary(PIECES))


def test_handles_edge_case_texts(spark, models):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 9000 + "ü" * 999_999,
        "ÜÜ Ö " * 300_000,
        "ABAB",
        "qqq",
    ]
    predictions = collect_sorted_by_id(
        identify_languages(make_documents(spark, texts), models)
    )
    for text, row in zip(texts, predictions, strict=True):
        has_letter = any(character.isalpha() for character in text or "")
        assert (row.lang_pred != "und") == (0.5 <= row.score <= 1) == has_letter
    assert [row.lang_pred for row in predictions[-4:-1]] == ["yy", "yy", "xx"]


def test_tie_is_broken_alphabetically_and_rejected(spark):
    docs = table(spark, [(1, "abab", "yy"), (2, "abab", "xx")])
    tied_models = train_language_models(docs, Vocabulary(PIECES))
    assert (
        rows(identify_languages(docs, tied_models), "lang_pred", "score")
        == [("xx", 0.5)] * 2
    )
    assert filter_identified(docs, tied_models).count() == 0


def test_only_identified_rows_are_kept(spark, models):
    docs = make_documents(spark, ["abab ba", "123 !", None]).withColumnRenamed(
        "source", "score"
    )
    assert rows(filter_identified(docs, models)) == rows(docs.filter("doc_id = 0"))


def test_fit_equals_bits_per_byte_saved_over_uniform_model(spark, models):
    def compute_likelihood(probs):
        return probs[ord(" ")] * sum(
            probs[seg].prod() for seg in enumerate_segmentations(b"ababa")
        )

    (row,) = identify_languages(
        make_documents(spark, ["ababa ABABA"]), models
    ).collect()
    learned_probs = np.exp(
        models.log_probabilities[:, models.languages.index(row.lang_pred)]
    )
    uniform_probs = np.full(len(learned_probs), 1 / len(learned_probs))
    bits_saved = np.log2(
        compute_likelihood(learned_probs) / compute_likelihood(uniform_probs)
    )
    assert row.fit == pytest.approx(bits_saved / len(" ababa"), rel=1e-4)


def test_unknown_languages_are_rejected_regardless_of_score(spark):
    monolingual_model = train_language_models(
        table(spark, [(i, random_text(i, 80), "xx") for i in range(40)])
    )
    encoded = base64.b64encode(random.Random(0).randbytes(300)).decode()
    greek_text = "Σήμερα ο καιρός είναι καλός"
    docs = make_documents(
        spark,
        [
            random_text(-99, 30),
            f"{random_text(-98, 80)} {greek_text}",
            greek_text,
            encoded,
        ],
    )
    assert (
        rows(identify_languages(docs, monolingual_model), "lang_pred", "score")
        == [("xx", 1.0)] * 4
    )
    assert rows(filter_identified(docs, monolingual_model), "doc_id") == [(0,), (1,)]


def test_all_texts_are_undetermined_without_labels(spark):
    docs = make_documents(spark, ["abab", None])
    predictions_df = identify_languages(
        docs, train_language_models(docs, Vocabulary(PIECES))
    )
    assert rows(predictions_df, "lang_pred", "score") == [("und", 0.0)] * 2


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out_df = (
        language_predictions(spark, medium_dir).filter("held_out").join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
