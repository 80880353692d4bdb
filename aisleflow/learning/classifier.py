"""Logistic regression on arbitrary feature columns, with support for nulls and unseen values."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

NUM_HASHED_FEATURES = 4096
MAX_ITERATIONS = 1_000

# Precision of the Gaussian prior (L2 penalty) on each coefficient. Matters only for rare features.
PRIOR_PRECISION = 4.0

# Predicted probabilities are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-6


def fit_predict_probability(
    df: DataFrame, train_df: DataFrame, label: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Fit a model of ``label`` on ``train_df`` and add the predicted ``probability`` to ``df``.

    String features are categorical and numeric ones are used as is. Feature hashing keeps the
    model size fixed. If the training data has only one class, the smoothed base rate is used.
    """
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    examples = train_df.withColumns({**features, "label": label.cast("double")})
    num_rows, num_positives = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        return df.withColumn("probability", lit((num_positives + 1) / (num_rows + 2)))
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / num_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(hasher.transform(examples))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The regression did not converge in {MAX_ITERATIONS} iterations"
        )
    predictions = model.transform(hasher.transform(df.withColumns(dict(features))))
    capped_probability = least(
        vector_to_array("probability")[1], lit(1 - PROBABILITY_EPSILON)
    )
    probability = greatest(capped_probability, lit(PROBABILITY_EPSILON)).alias(
        "probability"
    )
    return predictions.select(*df.columns, probability)
