"""Registry of the tables, reports and queries available to the CLI."""

import inspect
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from paystrata.models import (
    anomalies,
    categories,
    declines,
    forecast,
    lapse,
    recommendations,
    segments,
)
from paystrata.models import queries as model_queries
from paystrata.plans import (
    corrections,
    extract,
    fact,
    history,
    jobs,
    marts,
    operations,
    wide,
)
from paystrata.plans import queries as plan_queries
from paystrata.plans.layers import with_date_and_roubles
from paystrata.plans.warehouse import CORE_TABLES, Warehouse
from paystrata.quality import constraints, monitors, reconcile
from paystrata.quality import queries as quality_queries
from paystrata.reports import clients, estimates, merchants, risk, spend
from paystrata.reports import queries as report_queries
from paystrata.sources.table import Table
from paystrata.streaming import alerts, intake, reversals, sessions
from paystrata.streaming import queries as stream_queries
from paystrata.streaming.clients import CURRENT_CLIENTS

Query = Callable[[SparkSession, str], DataFrame]
Report = Callable[[Warehouse, date], DataFrame]

ALL_TABLES = (
    *CORE_TABLES,
    fact.FACT_QUARANTINE,
    wide.WIDE_QUARANTINE,
    marts.DAILY_WITHHELD,
    jobs.CHECK_LOG,
    corrections.CORRECTION_LOG,
    corrections.CORRECTION_QUARANTINE,
    history.CLIENT_HISTORY,
    history.CLIENT_RECORDS,
    extract.EXTRACTED,
    clients.STATEMENTS,
    merchants.MERCHANT_MART,
    estimates.AUDIENCE_SKETCHES,
    intake.UNREADABLE_RECORDS,
    intake.BAD_MESSAGES,
    CURRENT_CLIENTS,
    alerts.SLOT_COUNTS,
    alerts.DECLINE_ALERTS,
    sessions.SESSIONS,
    reversals.SUCCESSES_SEEN,
    reversals.REVERSALS_SEEN,
    reversals.REVERSED_PAYMENTS,
)


def existing_tables(warehouse: Warehouse) -> list[Table]:
    """Return the registered tables that exist in the warehouse."""
    return [warehouse.table(layout) for layout in ALL_TABLES if warehouse.has(layout)]


def folder_queries() -> dict[str, Query]:
    """Return all queries that run on a directory of input tables, keyed by name."""
    return {
        name: query
        for module in (
            plan_queries,
            operations,
            quality_queries,
            report_queries,
            stream_queries,
            model_queries,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_staged_payments(warehouse: Warehouse) -> DataFrame:
    return with_date_and_roubles(warehouse.staging.read(), warehouse.rates)


def _staging_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda warehouse, as_of: report(_read_staged_payments(warehouse))


def _fact_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda warehouse, as_of: report(warehouse.fact.read())


def _wide_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda warehouse, as_of: report(warehouse.wide.read())


def _star_report(report: Callable[..., DataFrame]) -> Report:
    return lambda warehouse, as_of: report(warehouse.star())


def _prediction_report(model: Callable[..., DataFrame]) -> Report:
    """Wrap a model as a report that trains on payments through the as-of date and predicts the following days."""
    return lambda warehouse, as_of: model(warehouse.star(), as_of + timedelta(days=1))


def _orphans(warehouse: Warehouse, as_of: date) -> DataFrame:
    return constraints.find_orphan_keys(
        warehouse.staging.read(), warehouse.clients.read(), warehouse.merchants.read()
    )


def _layers_by_day(warehouse: Warehouse, as_of: date) -> DataFrame:
    layers = dict(
        staged=_read_staged_payments(warehouse),
        fact=warehouse.fact.read(),
        wide=warehouse.wide.read(),
    )
    return reconcile.reconcile_layers_by("tx_date", **layers)


def _distinct_clients(warehouse: Warehouse, as_of: date) -> DataFrame:
    return estimates.distinct_clients(
        warehouse.table(estimates.AUDIENCE_SKETCHES).read()
    )


WAREHOUSE_REPORTS: dict[str, Report] = {
    "orphans": _orphans,
    "layers_by_day": _layers_by_day,
    "id_gaps": _staging_report(monitors.id_gaps),
    "hourly_volumes": _staging_report(monitors.hourly_volumes),
    "column_profile": _staging_report(monitors.column_profile),
    "repeats": _staging_report(monitors.repeats),
    "lateness": _staging_report(monitors.lateness),
    "audit_sample": _staging_report(monitors.stratified_sample),
    "spend_by_city_category": _wide_report(spend.by_city_and_category),
    "spend_cube": _wide_report(spend.cube),
    "rolling_weeks": _star_report(spend.rolling_weeks),
    "top_clients": lambda warehouse, as_of: clients.top_spenders(
        warehouse.client_mart.read()
    ),
    "value_scores": lambda warehouse, as_of: clients.value_scores(
        warehouse.star(), as_of
    ),
    "daily_activity": _fact_report(clients.daily_activity),
    "retention": _star_report(clients.retention),
    "spend_concentration": _star_report(clients.spend_concentration),
    "category_mix": _star_report(clients.category_mix),
    "category_sets": _star_report(clients.frequent_category_sets),
    "lookalikes": _fact_report(clients.lookalikes),
    "market_leaders": _star_report(merchants.market_leaders),
    "merchant_growth": _star_report(merchants.growth_by_month),
    "merchant_affinity": _fact_report(merchants.closest_audiences),
    "flow_rank": _star_report(merchants.flow_rank),
    "local_markets": _star_report(merchants.local_markets),
    "retries": _fact_report(risk.retries),
    "decline_streaks": _fact_report(risk.streaks),
    "decline_spikes": _fact_report(risk.decline_spikes),
    "velocity": _fact_report(risk.velocity),
    "unusual_amounts": _fact_report(risk.outliers),
    "distinct_clients": _distinct_clients,
    "ticket_quantiles": _wide_report(estimates.ticket_quantiles),
    "heavy_merchants": _fact_report(estimates.heavy_merchants),
    "audience_overlap": _star_report(estimates.audience_overlap),
    "decline_probabilities": _prediction_report(declines.decline_probabilities),
    "lapse_probabilities": _prediction_report(lapse.lapse_probabilities),
    "recommendations": _prediction_report(recommendations.backtested_recommendations),
    "spend_forecast": _prediction_report(forecast.spend_forecast),
    "segments": _star_report(segments.behavioural_segments),
    "inferred_categories": _star_report(categories.inferred_categories),
    "anomaly_scores": _star_report(anomalies.anomaly_scores),
}
