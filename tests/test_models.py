"""Tests for model quality on holdout data, data leakage and edge-case handling."""

import math
import shutil
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from paystrata.dataset import Dataset
from paystrata.models import queries
from paystrata.models.declines import decline_probabilities
from paystrata.models.logistic import FitConfig
from paystrata.models.segments import behavioural_segments
from paystrata.operators.communities import find_communities
from tests.comparison import connect, query_layers
from tests.example import CLIENTS, MERCHANTS, payment
from tests.rows import values, write_inputs


@pytest.fixture(scope="module")
def supplied_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, supplied_dir, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else supplied_dir


@pytest.fixture(scope="module")
def run(spark):
    """Return a query runner that caches results across tests by query and data directory."""
    cache = {}

    def run_query(query, data_dir: str) -> pd.DataFrame:
        if (query, data_dir) not in cache:
            result = query(spark, data_dir).toArrow().to_pandas()
            cache[query, data_dir] = result.sort_values(
                list(result.columns[:2]), ignore_index=True
            )
        return cache[query, data_dir]

    return run_query


@pytest.fixture
def altered(supplied_dir, tmp_path):
    """Return a function that copies the supplied tables and replaces one with a SQL query result."""

    def copy_with_override(table: str, sql: str) -> str:
        for name in ("transactions_raw", "dim_client", "dim_merchant"):
            shutil.copyfile(
                f"{supplied_dir}/{name}.parquet", tmp_path / f"{name}.parquet"
            )
        connect(supplied_dir).sql(sql).write_parquet(str(tmp_path / f"{table}.parquet"))
        return str(tmp_path)

    return copy_with_override


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_every_settled_holdout_payment_has_decline_probability(run, data_dir):
    scored = run(queries.predict_declines, data_dir)
    assert list(zip(scored.tx_id, scored.declined)) == query_layers(
        data_dir,
        """SELECT tx_id, status = 'declined' FROM payments
           WHERE status IN ('success', 'declined') AND tx_ts >= '2026-09-01' ORDER BY 1""",
    )
    assert scored.decline_probability.between(0, 1).all()


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.62), ("sf0.1", 0.67)])
def test_decline_probabilities_meet_min_auc_and_are_calibrated(
    run, data_root, scale, least_area
):
    scored = run(queries.predict_declines, str(data_root / scale))
    assert area_under_curve(scored.declined, scored.decline_probability) >= least_area
    assert scored.decline_probability.mean() == pytest.approx(
        scored.declined.mean(), rel=0.25
    )


def test_decline_probabilities_ignore_holdout_labels(run, supplied_dir, altered):
    all_declined_dir = altered(
        "transactions_raw",
        """SELECT * REPLACE (if(tx_ts >= '2026-09-01' AND status = 'success', 'declined', status) AS status)
           FROM transactions_raw""",
    )
    before, after = (
        run(queries.predict_declines, path) for path in (supplied_dir, all_declined_dir)
    )
    assert np.allclose(before.decline_probability, after.decline_probability, atol=1e-6)


def test_every_recently_active_client_has_lapse_probability(run, data_dir):
    scored = run(queries.predict_client_lapse, data_dir)
    assert list(zip(scored.client_id, scored.recent_tx, scored.lapsed)) == query_layers(
        data_dir,
        """SELECT client_id, count(*) FILTER (tx_date BETWEEN '2026-07-13' AND '2026-09-10') AS recent,
                  count(*) FILTER (tx_date BETWEEN '2026-09-11' AND '2026-10-10') = 0
           FROM successes JOIN dim_client USING (client_id) GROUP BY 1 HAVING recent > 0 ORDER BY 1""",
    )
    assert scored.lapse_probability.between(0, 1).all()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lapse_probabilities_meet_min_auc_and_are_calibrated(run, data_root, scale):
    scored = run(queries.predict_client_lapse, str(data_root / scale))
    assert area_under_curve(scored.lapsed, scored.lapse_probability) >= 0.72
    assert scored.lapse_probability.mean() == pytest.approx(
        scored.lapsed.mean(), abs=0.1
    )


def test_lapse_probabilities_ignore_holdout_payments(run, supplied_dir, altered):
    train_dir = altered(
        "transactions_raw", "FROM transactions_raw WHERE tx_ts < '2026-09-11'"
    )
    before, after = (
        run(queries.predict_client_lapse, path).lapse_probability
        for path in (supplied_dir, train_dir)
    )
    assert np.allclose(before, after, atol=1e-6)


def test_clusters_have_correct_centroid_distances_and_meet_min_explained_variance(
    run, data_dir
):
    client_categories = query_layers(
        data_dir,
        "SELECT client_id, category FROM joined WHERE status = 'success' AND category IS NOT NULL",
    )
    counts = pd.crosstab(*map(pd.Series, zip(*client_categories)))
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    clusters = run(queries.cluster_clients, data_dir).set_index("client_id")
    assert clusters.tx_success.to_dict() == counts.sum(axis=1).to_dict()
    assert set(clusters.cluster_no) <= set(range(6))
    centroids = profiles.groupby(clusters.cluster_no).transform("mean")
    assert np.allclose(
        clusters.squared_distance, ((profiles - centroids) ** 2).sum(axis=1)
    )
    assert (
        clusters.squared_distance.sum()
        <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_identical_profiles_share_a_cluster(spark, tmp_path):
    payments = [payment(tx_id, client=1 + tx_id % 3 // 2) for tx_id in range(30)]
    data_dir = write_inputs(
        tmp_path, transactions_raw=payments, dim_client=CLIENTS, dim_merchant=MERCHANTS
    )
    assert values(queries.cluster_clients(spark, data_dir)) == [
        (1, 20, 0, 0.0),
        (2, 10, 0, 0.0),
    ]


def _get_merchants_by_client(data_dir: str, condition: str) -> dict[int, set[int]]:
    sql = f"SELECT client_id, list(merchant_id) FROM joined WHERE status = 'success' AND {condition} GROUP BY 1"
    return defaultdict(
        set,
        {client: set(merchants) for client, merchants in query_layers(data_dir, sql)},
    )


def test_recommends_up_to_five_unseen_merchants_per_client(run, data_dir):
    train = _get_merchants_by_client(data_dir, "tx_ts < '2026-09-01'")
    holdout = _get_merchants_by_client(data_dir, "tx_ts >= '2026-09-01'")
    known_merchants = set().union(*train.values())
    recommendations = run(queries.recommend_merchants, data_dir)
    assert set(recommendations.client_id) == {
        client for client in train if known_merchants - train[client]
    }
    for client, rows in recommendations.groupby("client_id"):
        candidates = known_merchants - train[client]
        assert list(rows.place) == list(range(1, min(5, len(candidates)) + 1))
        assert rows.merchant_id.is_unique and set(rows.merchant_id) <= candidates
        assert rows.score.is_monotonic_decreasing and np.isfinite(rows.score).all()
        assert list(rows.paid_later) == [
            merchant in holdout[client] for merchant in rows.merchant_id
        ]


def test_recommendations_beat_popularity_baseline(run, supplied_dir):
    train = _get_merchants_by_client(supplied_dir, "tx_ts < '2026-09-01'")
    holdout = _get_merchants_by_client(supplied_dir, "tx_ts >= '2026-09-01'")
    client_counts = Counter(
        merchant for merchants in train.values() for merchant in merchants
    )
    popular_merchants = sorted(
        client_counts, key=lambda merchant: (-client_counts[merchant], merchant)
    )
    baseline_hits = sum(
        len(
            holdout[client].intersection(
                [merchant for merchant in popular_merchants if merchant not in seen][:5]
            )
        )
        for client, seen in train.items()
    )
    assert (
        run(queries.recommend_merchants, supplied_dir).paid_later.sum() > baseline_hits
    )


def test_recommendations_ignore_holdout_payments(run, supplied_dir, altered):
    train_dir = altered(
        "transactions_raw", "FROM transactions_raw WHERE tx_ts < '2026-09-01'"
    )
    before, after = (
        run(queries.recommend_merchants, path) for path in (supplied_dir, train_dir)
    )
    pd.testing.assert_frame_equal(
        before.drop(columns="paid_later"), after.drop(columns="paid_later")
    )


def test_forecast_includes_exact_actuals_and_baselines(run, data_dir):
    forecast = run(queries.forecast_daily_spend, data_dir)
    assert list(
        forecast.drop(columns="forecast_rub").itertuples(index=False, name=None)
    ) == query_layers(
        data_dir,
        """SELECT category, DATE '2026-09-27' + ahead,
                  coalesce(sum(spent) FILTER (tx_date = DATE '2026-09-27' + ahead), 0),
                  coalesce(sum(spent) FILTER (tx_date = DATE '2026-09-20' + ahead % 7), 0)
           FROM (SELECT *, CAST(unnest(range(14)) AS INTEGER) AS ahead FROM successes)
           JOIN dim_merchant USING (merchant_id)
           WHERE category IS NOT NULL GROUP BY category, ahead HAVING min(tx_date) < '2026-09-27' ORDER BY 1, 2""",
    )
    assert np.isfinite(forecast.forecast_rub).all()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(run, data_root, scale):
    forecast = run(queries.forecast_daily_spend, str(data_root / scale))
    actual = forecast.actual_rub.astype(float)
    assert (forecast.forecast_rub - actual).abs().sum() < (
        forecast.baseline_rub.astype(float) - actual
    ).abs().sum()


def test_forecast_ignores_holdout_payments(run, supplied_dir, altered):
    train_dir = altered(
        "transactions_raw", "FROM transactions_raw WHERE tx_ts < '2026-09-27'"
    )
    before, after = (
        run(queries.forecast_daily_spend, path).forecast_rub
        for path in (supplied_dir, train_dir)
    )
    assert np.allclose(before, after)


@pytest.mark.parametrize(
    "query", [queries.forecast_daily_spend, queries.predict_client_lapse]
)
def test_oldest_payments_affect_predictions(run, supplied_dir, altered, query):
    truncated_dir = altered(
        "transactions_raw", "FROM transactions_raw WHERE tx_ts >= '2026-03-20'"
    )
    assert not np.allclose(
        *(run(query, path).iloc[:, -1] for path in (supplied_dir, truncated_dir))
    )


def test_every_eligible_merchant_has_category_inferred_from_other_merchants(
    run, data_dir
):
    predictions = run(queries.infer_merchant_category, data_dir)
    assert list(
        zip(predictions.merchant_id, predictions.tx_count, predictions.category)
    ) == query_layers(
        data_dir,
        """SELECT merchant_id, count(*), category FROM payments JOIN dim_merchant USING (merchant_id)
           GROUP BY ALL HAVING count(*) >= 30 ORDER BY 1""",
    )
    assert predictions.confidence.between(0, 1).all()
    for row in predictions.itertuples():
        assert row.predicted_category in set(
            predictions.category.drop(row.Index).dropna()
        )


def test_category_inference_meets_min_accuracy(run, supplied_dir):
    predictions = run(queries.infer_merchant_category, supplied_dir).dropna(
        subset="category"
    )
    assert (predictions.predicted_category == predictions.category).mean() >= 0.8


def test_category_inference_ignores_merchants_own_label(run, supplied_dir, altered):
    relabelled_dir = altered(
        "dim_merchant",
        "SELECT * REPLACE (if(merchant_id = 1, 'other', category) AS category) FROM dim_merchant",
    )
    before, after = (
        run(queries.infer_merchant_category, path).iloc[0]
        for path in (supplied_dir, relabelled_dir)
    )
    assert (after.category, after.predicted_category) == (
        "other",
        before.predicted_category,
    )
    assert after.confidence == pytest.approx(before.confidence)


def test_sole_labelled_merchant_has_no_prediction(spark, tmp_path):
    payments = [payment(tx_id, merchant=1 + tx_id % 2) for tx_id in range(60)]
    data_dir = write_inputs(
        tmp_path,
        transactions_raw=payments,
        dim_merchant=[(1, "a", "Кафе"), (2, "b", None)],
    )
    predictions = values(queries.infer_merchant_category(spark, data_dir))
    assert predictions == [(1, 30, "Кафе", None, None), (2, 30, None, "Кафе", 1.0)]


def test_every_payment_has_finite_anomaly_score(run, data_dir):
    scored = run(queries.score_payment_anomalies, data_dir)
    assert list(zip(scored.tx_id)) == query_layers(
        data_dir, "SELECT tx_id FROM payments ORDER BY 1"
    )
    assert scored.anomaly_score.between(0, math.inf, inclusive="left").all()


def test_injected_anomalies_rank_above_original_payments(run, altered):
    # Inject synthetic anomalies: copy about 1 in 200 payments to another client, at 04:00 and 8x the amount.
    injected_dir = altered(
        "transactions_raw",
        """SELECT * REPLACE (-tx_id AS tx_id, 1 + tx_id % 900 AS client_id,
                             CAST(amount * 8 AS DECIMAL(12, 2)) AS amount,
                             date_trunc('day', tx_ts) + INTERVAL 4 HOUR AS tx_ts)
           FROM transactions_raw WHERE hash(tx_id) % 200 = 0 AND amount < 1000000
           UNION ALL FROM transactions_raw""",
    )
    scored = run(queries.score_payment_anomalies, injected_dir)
    assert area_under_curve(scored.tx_id < 0, scored.anomaly_score) >= 0.97


@pytest.mark.parametrize(("finding", "least_area"), [("fraud", 0.85), ("mistake", 0.9)])
def test_confirmed_fraud_and_mistakes_rank_above_genuine_payments(
    run, supplied_dir, finding, least_area
):
    reviews = pd.read_parquet(f"{supplied_dir}/payment_reviews.parquet").sort_values(
        "review_id"
    )
    reviews = reviews.drop_duplicates("tx_id", keep="last").merge(
        run(queries.score_payment_anomalies, supplied_dir)
    )
    reviews = reviews[reviews.verdict.isin([finding, "genuine"])]
    assert (
        area_under_curve(reviews.verdict == finding, reviews.anomaly_score)
        >= least_area
    )


def test_anomaly_model_learns_hours_and_currencies_per_client(spark, tmp_path):
    night = dict(client=1, currency="CNY", at="2026-10-10 03:00:00")
    day = dict(client=2, at="2026-10-10 13:00:00")
    cases = [
        night | dict(merchant=2),
        day | dict(merchant=2, at=night["at"]),
        night,
        night | dict(currency="GBP"),
    ]
    payments = [
        payment(tx_id, **overrides)
        for tx_id, overrides in enumerate([*cases, *[night, day] * 50])
    ]
    data_dir = write_inputs(
        tmp_path, transactions_raw=payments, dim_client=CLIENTS, dim_merchant=MERCHANTS
    )
    usual_hour, unusual_hour, usual_currency, unusual_currency = (
        queries.score_payment_anomalies(spark, data_dir).orderBy("tx_id").take(4)
    )
    assert unusual_hour.hour_surprise > usual_hour.hour_surprise + 1
    assert unusual_currency.currency_surprise > usual_currency.currency_surprise + 1


def test_fit_logs_when_max_iterations_is_reached(spark, awkward_dir, caplog):
    star = Dataset(spark, awkward_dir).star()
    decline_probabilities(
        star, queries.HOLDOUT_START, FitConfig(penalty=0.1, max_iterations=1)
    )
    behavioural_segments(star, max_iterations=1)
    find_communities(star.paid_pairs().toDF("member", "item"), max_iterations=1)
    assert caplog.text.count("was stopped after 1 iterations") == 3


def test_main_reason_identifies_anomalous_feature(spark, tmp_path):
    anomalies = {
        "amount": dict(amount="90000.00"),
        "hour": dict(at="2026-10-10 03:00:00"),
        "currency": dict(currency="GBP"),
        "merchant": dict(merchant=2),
    }
    payments = [
        payment(tx_id, **overrides)
        for tx_id, overrides in enumerate([*anomalies.values(), *[{}] * 50])
    ]
    data_dir = write_inputs(
        tmp_path, transactions_raw=payments, dim_client=CLIENTS, dim_merchant=MERCHANTS
    )
    scored_df = queries.score_payment_anomalies(spark, data_dir)
    _, reasons, scores = zip(
        *values(scored_df, "tx_id", "main_reason", "anomaly_score")
    )
    assert list(reasons[:4]) == list(anomalies)
    assert min(scores[:4]) > max(scores[4:])
