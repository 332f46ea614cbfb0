"""Train and apply each model on a directory of input tables. Predictions include the actual outcomes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from paystrata.dataset import AS_OF, Dataset
from paystrata.models import (
    anomalies,
    categories,
    declines,
    forecast,
    lapse,
    recommendations,
    segments,
)

HOLDOUT_START = date(2026, 9, 1)
FORECAST_DAYS = 14


def _trailing_window_start(days: int) -> date:
    return AS_OF - timedelta(days=days - 1)


def predict_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the decline probability of each settled payment in the holdout period, training on earlier ones."""
    return declines.decline_probabilities(
        Dataset(spark, data_dir).star(), HOLDOUT_START
    )


def predict_client_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active client's probability of not paying in the last 30 days, using earlier data."""
    return lapse.lapse_probabilities(
        Dataset(spark, data_dir).star(), _trailing_window_start(lapse.HORIZON_DAYS)
    )


def cluster_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients with at least ten successful payments into six behavioural segments."""
    return segments.behavioural_segments(Dataset(spark, data_dir).star())


def recommend_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new merchants per client and flag those the client paid in the holdout period."""
    return recommendations.backtested_recommendations(
        Dataset(spark, data_dir).star(), HOLDOUT_START
    )


def forecast_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's spend for the last two weeks from earlier data, with actuals and a naive baseline."""
    return forecast.spend_forecast(
        Dataset(spark, data_dir).star(),
        _trailing_window_start(FORECAST_DAYS),
        FORECAST_DAYS,
    )


def infer_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each merchant's category from its payments, training on the other merchants."""
    return categories.inferred_categories(Dataset(spark, data_dir).star())


def score_payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each payment's amount, hour, currency and merchant are for its client."""
    return anomalies.anomaly_scores(Dataset(spark, data_dir).star())
