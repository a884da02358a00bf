"""Linear models whose features are SQL expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

# Floating-point sums are order-dependent, so coefficients are rounded to make fits reproducible.
_DECIMALS = 6


def fit_predictor(
    estimator: Estimator, training_df: DataFrame, features: Sequence[str]
) -> Column:
    """Fit a Spark ML model and return its linear predictor as a plain column expression.

    `training_df` needs `label` and, if the estimator uses it, `weight`. Null features become 0.
    """
    feature_exprs = [f"coalesce(double({feature}), 0D)" for feature in features]
    feature_vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    model = estimator.fit(training_df.withColumn("features", feature_vector))
    weights = [model.intercept, *model.coefficients.toArray().tolist()]
    terms = [
        f"{round(w, _DECIMALS)}D * {expr}"
        for w, expr in zip(weights, ["1", *feature_exprs])
    ]
    return F.expr(" + ".join(terms))


def null_prediction() -> Column:
    """Return the null prediction used when there is no usable training data."""
    return lit(None).cast("double")
