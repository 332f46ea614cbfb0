"""Unsupervised anomaly scoring of payments against each client's behaviour profile.

Scoring is leave-one-out: each payment is compared only with the others. Profiles are counts and sums rolled
up from totals per client, merchant and currency, so payments are aggregated once and joined once regardless
of client size. Profiles of clients with few payments are smoothed towards merchant or global priors.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from paystrata.functions.measures import zero_if_null
from paystrata.models.features import log_amount
from paystrata.operators.keyed import join_null_safe
from paystrata.plans.layers import Star
from paystrata.scratch import materialize, materialize_and_measure

PAIR_KEYS = ["client_id", "merchant_id"]
# Smoothing strength: the weight of the prior, as a pseudo-count of payments.
PRIOR_PAYMENTS = 10.0
MIN_VARIANCE = 0.05
HOURS_PER_BAND = 3
# Count column names, one per hour band. Band 0 holds payments with a null timestamp.
HOUR_COUNTS = [f"hour_{band}" for band in range(24 // HOURS_PER_BAND + 1)]


def _hour_band() -> Column:
    return zero_if_null(floor(hour("tx_ts") / HOURS_PER_BAND) + 1).cast("int")


def _with_payment_features(facts: DataFrame) -> DataFrame:
    """Derive ``size`` (log amount) and ``hour``. Zero amounts are card checks, not purchases, so ``size`` is null."""
    size = when(col("amount_rub") != 0, log_amount())
    features = {"size": size, "hour": _hour_band()}
    return facts.withColumns(features).select(
        "tx_id", *PAIR_KEYS, "currency", *features
    )


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_payments(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*PAIR_KEYS, "currency").agg(
        F.count("*").alias("payments"),
        F.count("size").alias("priced"),
        zero_if_null(F.sum("size")).alias("size"),
        zero_if_null(F.sum(col("size") ** 2)).alias("size_squared"),
        *[
            count_if(col("hour") == band).alias(name)
            for band, name in enumerate(HOUR_COUNTS)
        ],
    )


def _with_payment_counts(totals: DataFrame, **groupings: list[str]) -> DataFrame:
    """Add a column per keyword argument, holding the payment count for the given grouping keys."""
    with_counts = totals
    for name, keys in groupings.items():
        with_counts = join_null_safe(
            with_counts,
            materialize(totals.groupBy(*keys).agg(F.sum("payments").alias(name))),
            keys,
        )
    return with_counts


def _build_merchant_profiles(pair_totals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return each merchant's counts and ``usual_size``, its mean log amount smoothed towards the category mean."""
    totals = pair_totals.groupBy("merchant_id").agg(
        *_sum_columns(["payments", "priced", "size", *HOUR_COUNTS])
    )
    totals = materialize(
        totals.join(merchants.select("merchant_id", "category"), "merchant_id", "left")
    )
    categories = totals.groupBy("category").agg(
        zero_if_null(try_divide(F.sum("size"), F.sum("priced"))).alias("typical")
    )
    smoothed_mean = (col("size") + PRIOR_PAYMENTS * col("typical")) / (
        col("priced") + PRIOR_PAYMENTS
    )
    return join_null_safe(totals, categories, ["category"]).select(
        "merchant_id",
        struct("payments", *HOUR_COUNTS).alias("merchant"),
        smoothed_mean.alias("usual_size"),
    )


def _build_client_profiles(pair_totals: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each client's counts and ``excess``, the sum of log-amount residuals from the merchant means.

    ``variance`` is the median within-client variance in the client's segment, so that outliers
    cannot inflate it and mask one another.
    """
    mean = col("usual_size")
    count = col("priced")
    size = col("size")
    residuals = pair_totals.withColumns(
        {
            "excess": size - count * mean,
            "squared": col("size_squared") - 2 * mean * size + count * mean**2,
        }
    )
    sum_cols = ["payments", "priced", "excess", *HOUR_COUNTS]
    totals = residuals.groupBy("client_id").agg(*_sum_columns([*sum_cols, "squared"]))
    totals = materialize(
        totals.join(clients.select("client_id", "segment"), "client_id", "left")
    )
    client_variance = try_divide(
        col("squared") - try_divide(col("excess") ** 2, count), count - 1
    )
    segment_variance = greatest(
        percentile_approx(client_variance, 0.5), lit(MIN_VARIANCE)
    )
    segments = totals.groupBy("segment").agg(segment_variance.alias("variance"))
    profile = struct(*sum_cols, "variance")
    return join_null_safe(totals, segments, ["segment"]).select(
        "client_id", profile.alias("client")
    )


def _leave_one_out_share(
    count: Column, profile_col: str, prior_share: Column
) -> Column:
    """Return the smoothed leave-one-out frequency within a profile. ``count`` includes the current payment."""
    return (count - 1 + PRIOR_PAYMENTS * prior_share) / (
        col(profile_col)["payments"] - 1 + PRIOR_PAYMENTS
    )


def _surprisal_terms() -> dict[str, Column]:
    """Return the non-negative score components, on a log scale so that they can be summed.

    Currency and merchant are scored by their rarity for the client relative to their global rarity, so a
    small shop or a foreign currency is not anomalous in itself. The hour is scored by its rarity at the
    merchant, plus a penalty if it is rarer for the client than it is globally.
    """

    def hour_band_count(profile_col: str) -> Column:
        return get(
            array(*[col(profile_col)[name] for name in HOUR_COUNTS]), col("hour")
        )

    def relative_rarity(client_count: Column, global_count: Column) -> Column:
        global_share = global_count / col("everyone.payments")
        return global_share / _leave_one_out_share(client_count, "client", global_share)

    global_hour_share = hour_band_count("everyone") / col("everyone.payments")
    merchant_hour_share = _leave_one_out_share(
        hour_band_count("merchant"), "merchant", global_hour_share
    )
    hour_rarity = greatest(
        relative_rarity(hour_band_count("client"), hour_band_count("everyone")),
        lit(1.0),
    )
    residual = col("size") - col("usual_size")
    mean_residual = (col("client.excess") - residual) / (
        col("client.priced") - 1 + PRIOR_PAYMENTS
    )
    return {
        "amount": zero_if_null(
            (residual - mean_residual) ** 2 / (2 * col("client.variance"))
        ),
        "hour": log(hour_rarity / merchant_hour_share),
        "currency": log1p(
            relative_rarity(col("by_client_in_currency"), col("in_currency"))
        ),
        "merchant": log1p(
            relative_rarity(col("by_client_at_merchant"), col("merchant.payments"))
        ),
    }


def anomaly_scores(star: Star) -> DataFrame:
    """Return each payment's amount, hour, currency and merchant surprisal, their sum, and the largest as ``main_reason``.

    Payments with a null client are scored as one group, as are payments with a null merchant.
    """
    payments = _with_payment_features(star.facts)
    global_aggs = {
        name: zero_if_null(F.sum(name)) for name in ("payments", *HOUR_COUNTS)
    }
    totals, global_counts = materialize_and_measure(
        _aggregate_payments(payments), **global_aggs
    )
    merchants = materialize(_build_merchant_profiles(totals, star.merchants))
    clients = materialize(
        _build_client_profiles(
            join_null_safe(totals, merchants, ["merchant_id"]), star.clients
        )
    )
    payment_counts = _with_payment_counts(
        totals.select(*PAIR_KEYS, "currency", "payments"),
        by_client_at_merchant=PAIR_KEYS,
        by_client_in_currency=["client_id", "currency"],
        in_currency=["currency"],
    )
    profiles = join_null_safe(
        join_null_safe(payment_counts, merchants, ["merchant_id"]),
        clients,
        ["client_id"],
    )
    surprisals = _surprisal_terms()
    scored = (
        join_null_safe(payments, profiles, [*PAIR_KEYS, "currency"])
        .withColumn(
            "everyone",
            struct(*[lit(count).alias(name) for name, count in global_counts.items()]),
        )
        .select(
            "tx_id",
            *PAIR_KEYS,
            *[value.alias(f"{name}_surprise") for name, value in surprisals.items()],
        )
    )
    terms = {name: col(f"{name}_surprise") for name in surprisals}
    largest = greatest(
        *[
            struct(term.alias("size"), lit(name).alias("reason"))
            for name, term in terms.items()
        ]
    )
    return scored.withColumns(
        {"anomaly_score": sum(terms.values()), "main_reason": largest["reason"]}
    )
