"""Predict which recently active clients will lapse (churn)."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    lit,
    log,
    log1p,
    struct,
    when,
)

from paystrata.functions.measures import is_success, zero_if_null
from paystrata.models.logistic import FitConfig, with_probability
from paystrata.plans.layers import Star
from paystrata.scratch import materialize

RECENT_DAYS = 60
HORIZON_DAYS = 30
TRAINING_OFFSETS = (30, 45, 60, 75, 90)


def _snapshot_struct(cutoff: date) -> Column:
    """Aggregate a client's daily payment counts into features from all history before ``cutoff`` and a lapse label."""
    days_before = datediff(lit(cutoff), "tx_date")

    def count_payments_between(min_days: int, max_days: int) -> Column:
        return zero_if_null(
            F.sum(when(days_before.between(min_days, max_days), col("payments")))
        )

    past_offset = when(days_before >= 1, days_before)
    return struct(
        lit(cutoff).alias("cutoff"),
        count_payments_between(1, RECENT_DAYS).alias("recent_tx"),
        count_payments_between(1, 14).alias("latest_tx"),
        count(past_offset).alias("active_days"),
        F.min(past_offset).alias("silent_days"),
        F.max(past_offset).alias("known_days"),
        (count_payments_between(1 - HORIZON_DAYS, 0) == 0).alias("lapsed"),
    )


def _build_snapshots(star: Star, cutoffs: list[date]) -> DataFrame:
    """Build one row per cutoff and client active in the preceding ``RECENT_DAYS`` days."""
    return (
        star.facts.filter(is_success())
        .groupBy("client_id", "tx_date")
        .agg(count("*").alias("payments"))
        .groupBy("client_id")
        .agg(array(*map(_snapshot_struct, cutoffs)).alias("snapshots"))
        .join(star.clients.select("client_id", "segment"), "client_id")
        .select("client_id", "segment", inline("snapshots"))
        .filter(col("recent_tx") > 0)
    )


def lapse_probabilities(
    star: Star,
    prediction_date: date,
    training_offsets: Sequence[int] = TRAINING_OFFSETS,
    fit_config: FitConfig = FitConfig(penalty=1e-4),
) -> DataFrame:
    """Predict the probability of no payment in the next 30 days for clients active in the 60 before ``prediction_date``.

    ``lapsed`` is the actual outcome; the model is fitted on earlier periods and never sees it. Its strongest
    feature is the estimated number of missed visits: days since the last payment times the usual visit frequency.

    ``training_offsets`` limit the labelled examples to one per client and offset: a snapshot taken that many
    days before ``prediction_date``. Each must be at least 30, so that its label is known by that date.
    """
    if min(training_offsets) < HORIZON_DAYS:
        raise ValueError(f"training offsets must be at least {HORIZON_DAYS} days")
    cutoffs = [
        prediction_date - timedelta(days=days) for days in (0, *training_offsets)
    ]
    recency_days = col("silent_days")
    frequency = col("active_days") / (col("known_days") - recency_days + 14)
    features = {
        "log_silence": log(recency_days),
        "log_pace": log(frequency),
        "log_missed_visits": log1p(recency_days * frequency),
        "log_latest": log1p("latest_tx"),
        "log_recent": log("recent_tx"),
    }
    rounded_features = {name: F.round(value, 1) for name, value in features.items()}
    snapshots = materialize(
        _build_snapshots(star, cutoffs).withColumns(rounded_features)
    )
    is_current = col("cutoff") == prediction_date
    train_df = snapshots.filter(~is_current)
    scoring_df = snapshots.filter(is_current)
    predictions = with_probability(
        train_df,
        scoring_df,
        [*features, "segment"],
        "lapsed",
        "lapse_probability",
        fit_config,
    )
    return predictions.select("client_id", "recent_tx", "lapsed", "lapse_probability")
