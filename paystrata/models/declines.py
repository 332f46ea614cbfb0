"""Predict the probability that a payment is declined."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    log,
    pmod,
    unix_date,
)

from paystrata.functions.measures import is_declined, is_success, zero_if_null
from paystrata.models.features import amount_band
from paystrata.models.logistic import FitConfig, with_probability
from paystrata.operators.keyed import all_not_null
from paystrata.plans.layers import Star
from paystrata.scratch import materialize

FOLDS = 5
# Sentinel fold for the payments being scored: their target encodings use all training folds.
SCORING_FOLD = -1
# Smoothing: a key's own history weighs as much as the base rate at this many expected declines.
PRIOR_DECLINES = 3.0
CATEGORICAL_FEATURES = ("amount_band", "hour", "currency", "segment", "category")
TARGET_ENCODED_COLUMNS = {
    "client_id": "client_record",
    "merchant_id": "merchant_record",
}


def _with_categorical_features(star: Star) -> DataFrame:
    return (
        star.joined(keep_unmatched=True)
        .withColumns({"amount_band": amount_band(), "hour": hour("tx_ts")})
        .withColumns({name: col(name).cast("string") for name in CATEGORICAL_FEATURES})
    )


def _compute_target_encoding(
    train_df: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Compute the smoothed out-of-fold log ratio of actual to expected declines per key and fold.

    Folds consist of whole days to prevent target leakage from a payment's own outcome or its retries.
    """
    counts = materialize(
        train_df.filter(all_not_null(key))
        .groupBy(key, "fold")
        .agg(count("*").alias("payments"), count_if("declined").alias("declines"))
    )
    scoring_counts = (
        counts.select(key, lit(SCORING_FOLD), lit(0), lit(0))
        .toDF(*counts.columns)
        .distinct()
    )

    def sum_out_of_fold(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy(key)) - col(name)

    ratio = (sum_out_of_fold("declines") + PRIOR_DECLINES) / (
        sum_out_of_fold("payments") * base_rate + PRIOR_DECLINES
    )
    encoding = F.round(log(ratio), 1).alias(TARGET_ENCODED_COLUMNS[key])
    return materialize(counts.unionByName(scoring_counts).select(key, "fold", encoding))


def decline_probabilities(
    star: Star, cutoff: date, fit_config: FitConfig = FitConfig(penalty=1e-3)
) -> DataFrame:
    """Train on settled payments before ``cutoff`` and score those on or after it.

    The model is a logistic regression on amount, hour, currency, segment, category and target encodings
    of the client and the merchant. Outcomes from the scoring period do not influence the predictions.
    """
    payments = star.facts.filter(is_success() | is_declined()).withColumn(
        "declined", is_declined()
    )
    is_train = col("tx_date") < cutoff
    train_df = payments.filter(is_train).withColumn(
        "fold", pmod(unix_date("tx_date"), lit(FOLDS))
    )
    scoring_df = payments.filter(~is_train)
    (base_rate,) = train_df.agg(zero_if_null(avg(col("declined").cast("int")))).first()
    encodings = {
        key: _compute_target_encoding(train_df, key, base_rate)
        for key in TARGET_ENCODED_COLUMNS
    }
    for key, encoding_df in encodings.items():
        train_df = train_df.join(encoding_df, [key, "fold"], "left")
        scoring_df = scoring_df.join(
            encoding_df.filter(col("fold") == SCORING_FOLD).drop("fold"), key, "left"
        )

    train_df, scoring_df = (
        _with_categorical_features(star.with_facts(df)) for df in (train_df, scoring_df)
    )
    feature_cols = [*CATEGORICAL_FEATURES, *TARGET_ENCODED_COLUMNS.values()]
    predictions = with_probability(
        train_df,
        scoring_df,
        feature_cols,
        "declined",
        "decline_probability",
        fit_config,
    )
    return predictions.select("tx_id", "declined", "decline_probability")
