"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, make_valid_utf8

from tripmart.llm.frames import pack_rows, store, hash_uniform, unpack_rows
from tripmart.llm.tasks import annotate, flat_map
from tripmart.llm.toxic_features import FOLDS, Lexicon, dense_features, learn_lexicon
from tripmart.operators.checkpoints import checkpoint_with_metrics

_CALIBRATION_FOLD = 0
# Every level of every tree is a Spark job, so the small feature table is kept in few partitions.
_ROWS_PER_TRAINING_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A model fitted by `train_toxicity_model`. Without trees, every text scores `toxic_share`."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    max_terms: int = 20_000,
    trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train on at most `max_labelled` documents, sampled by id from `labels` (`doc_id`, `toxic`).

    The lexicon of at most `max_terms` stems is also learned, so any language is supported. The
    sample is split into five folds, and each fold's features use the lexicon of the other four to
    prevent target leakage. Four folds train the trees and the fifth is held out for calibration.

    Null ids and labels are ignored, an id with conflicting labels counts as toxic, and an id with
    several texts uses the one that sorts first. If the training folds contain only one class, a
    constant model is returned.
    """
    sample, metrics = checkpoint_with_metrics(
        _sample_labelled_docs(docs, labels, max_labelled),
        in_loop=True,
        share="coalesce(avg(toxic), 0)",
        fitted_share=f"coalesce(avg(IF(fold = {_CALIBRATION_FOLD}, NULL, toxic)), 0)",
    )
    if metrics["fitted_share"] in (0, 1):
        return ToxicityModel(metrics["share"])
    lexicon = learn_lexicon(sample.df, metrics["share"], max_terms)

    def extract_features(batch):
        features = dense_features(batch["text"], lexicon, batch["fold"].to_numpy())
        yield {"toxic": batch["toxic"], "fold": batch["fold"], **features}

    examples = store(
        flat_map(
            sample.df, extract_features, "toxic int, fold int, features array<double>"
        )
    )
    train_df = (
        examples.df.filter(f"fold != {_CALIBRATION_FOLD}")
        .coalesce(examples.rows // _ROWS_PER_TRAINING_TASK + 1)
        .withColumn("features", array_to_vector("features"))
    )
    classifier = GBTClassifier(
        labelCol="toxic",
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.2,
        maxBins=128,
        seed=0,
    )
    gbt_model = classifier.fit(train_df)
    # Synthetic examples at 0 and 1 keep the calibration curve complete if the fold lacks a class.
    endpoints = docs.sparkSession.range(2, numPartitions=1).selectExpr(
        "id", "double(id)"
    )
    holdout_df = _predict_raw_scores(
        examples.df.filter(f"fold = {_CALIBRATION_FOLD}"), gbt_model
    )
    calibrator = IsotonicRegression(
        featuresCol="raw", labelCol="toxic", predictionCol="score"
    )
    calibration = calibrator.fit(holdout_df.select("toxic", "raw").union(endpoints))
    return ToxicityModel(metrics["share"], lexicon, gbt_model, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a text is toxic. Null text is treated as empty."""
    if model.trees is None:
        return docs.withColumn("score", lit(float(model.toxic_share)))
    features_df = annotate(
        pack_rows(docs, text=make_valid_utf8("text")),
        partial(dense_features, lexicon=model.lexicon),
        "features array<double>",
    )
    return unpack_rows(
        model.calibration.transform(_predict_raw_scores(features_df, model.trees)),
        "score",
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = store(
        valid_labels.groupBy("doc_id").agg(expr("int(max(int(toxic)) > 0) AS toxic"))
    )
    # Downsample first so the final limit does not collect `max_docs` rows from every partition.
    candidates = doc_labels.df.filter(
        hash_uniform("doc_id") * doc_labels.rows < 2 * max_docs
    )
    sampled = candidates.orderBy(hash_uniform("doc_id")).limit(max_docs)
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(expr("make_valid_utf8(min(text)) AS text"))
        .selectExpr("text", "toxic", f"int(pmod(xxhash64(text), {FOLDS})) AS fold")
    )


def _predict_raw_scores(
    features_df: DataFrame, trees: GBTClassificationModel
) -> DataFrame:
    predictions = trees.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return predictions.withColumn("raw", vector_to_array("probability")[1])
