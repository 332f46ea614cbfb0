"""Logistic regression training and scoring."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from paystrata.functions.measures import zero_if_null
from paystrata.scratch import materialize_and_measure, create_scratch_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitConfig:
    """Logistic regression hyperparameters.

    Training runs until convergence and logs a warning if it reaches ``max_iterations`` first. String features
    are hashed into ``hash_slots`` buckets, so increase that if they have thousands of distinct values.
    """

    penalty: float
    max_iterations: int = 1000
    hash_slots: int = 2**12


def with_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    name: str,
    config: FitConfig,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the probability of the boolean ``label_col`` to ``scoring_df``.

    String features are hashed as categoricals, so no vocabulary is collected and unseen values are safe.
    Null features are ignored. Duplicate examples become one weighted row, so coarse features keep the training
    set bounded as the data grows. If either class is missing, every row gets the smoothed base rate.
    """
    examples, counts = materialize_and_measure(
        train_df.groupBy(*feature_cols, col(label_col).cast("int").alias("label")).agg(
            count("*").alias("weight")
        ),
        total=zero_if_null(F.sum("weight")),
        positive=zero_if_null(F.sum(col("label") * col("weight"))),
    )
    if counts["positive"] in (0, counts["total"]):
        return scoring_df.withColumn(
            name, lit((counts["positive"] + 1) / (counts["total"] + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=config.hash_slots,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=config.penalty,
        maxIter=config.max_iterations,
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(examples))
    if model.summary.totalIterations >= config.max_iterations:
        log.warning(
            "the regression for %s was stopped after %d iterations",
            name,
            config.max_iterations,
        )
    # A freshly fitted model references the session through its training summary, and a session that has observed
    # metrics cannot be serialized to executors. Saving and reloading the model keeps only the coefficients.
    model_path = str(create_scratch_folder(train_df.sparkSession) / "model")
    model.save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(scoring_df)
    )
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias(name)
    )
