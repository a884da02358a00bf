"""Test toxicity scoring on held-out texts. All insults and texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    table,
)
from tripmart.llm.queries import toxicity_scores
from tripmart.llm.toxic_features import FOLDS, Lexicon, dense_features, learn_lexicon
from tripmart.llm.toxicity import score_toxicity, train_toxicity_model

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ("zorblat", "quixnork", "wétchvip")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{random_text(i, 20 + i % 50, 300)} {INSULTS[i % 3] * (i % 4 == 0)}"
        for i in range(600)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(600)] + [(0, 0), (1, None), (None, 1)]
    return train_toxicity_model(
        make_documents(spark, texts), table(spark, labels, LABEL_SCHEMA), trees=8
    )


def test_detects_obfuscated_insults(spark, model):
    variants = [
        "zorblat",
        "ZORBLAT!!",
        "z0rbl@t",
        "z.o.r.b.l.a.t",
        "quixnorks",
        "«WÉTCHVIP»",
    ]
    texts = [f"{random_text(-1, 40, 300)} {variant}" for variant in ["", *variants]]
    clean_score, *toxic_scores = (
        row.score
        for row in collect_sorted_by_id(
            score_toxicity(make_documents(spark, texts), model)
        )
    )
    assert clean_score < 0.1 and min(toxic_scores) > 0.9


def test_scores_edge_case_texts_and_preserves_other_columns(spark, model):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, random_text(0, 300_000, 300)])
    docs = docs.toDF("doc_id", "text", "features", "probability")
    scored = collect_sorted_by_id(score_toxicity(docs, model))
    assert all(0 <= row.score < 0.5 and row.features is None for row in scored)
    assert scored[0].score == scored[1].score


def test_lexicon_weights_are_computed_out_of_fold(spark):
    sample = [("zorblat", 1, 2)] * 9 + [("hello", 0, i % FOLDS) for i in range(90)]
    lexicon = learn_lexicon(
        table(spark, sample, "text string, toxic int, fold int"), 0.1, 100
    )
    weights = lexicon.weights[:, lexicon.terms.to_pylist().index("zorblat ")]
    assert weights[2] == 0 and min(np.delete(weights, 2)) > 0.5


def test_features_capture_word_form_and_context():
    lexicon = Lexicon(pa.array(["zorb"]), np.ones((FOLDS + 1, 1)))
    texts = [
        "zorblat a b c d you",
        "a b c d you zorblat",
        "ZORBLAT a b c d you",
        "z0rblat a b c d you",
        "zorblat a b c ! you",
    ]
    features = dense_features(pa.array(texts), lexicon)["features"].to_pylist()
    assert len(set(map(tuple, features))) == len(texts)
    assert (
        dense_features(pa.array(texts[2:3]), lexicon)["features"].to_pylist()
        == features[2:3]
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1)], 1)]
)
def test_single_class_training_gives_constant_score(spark, labels, score):
    docs = make_documents(spark, ["some text", None])
    model = train_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [
        score,
        score,
    ]


def test_held_out_accuracy_and_calibration(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_dir).filter("held_out").join(labels, "doc_id")
    )
    recall, precision, brier_score = held_out_df.selectExpr(
        "sum(predicted * toxic) / sum(toxic)",
        "sum(predicted * toxic) / sum(predicted)",
        "avg(pow(score - toxic, 2))",
    ).first()
    assert recall > 0.85 and precision > 0.9 and brier_score < 0.02
