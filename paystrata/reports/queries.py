"""Entry points that run the analyst reports on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paystrata.dataset import AS_OF, Dataset
from paystrata.plans.marts import build_client_rows
from paystrata.plans.warehouse import Warehouse
from paystrata.plans.wide import build_wide_in_bounded_tasks
from paystrata.reports import clients, estimates, merchants, risk, spend

REPORT_FIRST_DAY = date(2026, 8, 25)
REPORT_LAST_DAY = date(2026, 9, 7)


def spend_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful payment counts and spend per city and merchant category, sorted by spend descending."""
    return spend.by_city_and_category(Dataset(spark, data_dir).star().wide())


def wide_date_range_report(
    spark: SparkSession,
    data_dir: str,
    start_date: date = REPORT_FIRST_DAY,
    end_date: date = REPORT_LAST_DAY,
) -> DataFrame:
    """Aggregate payments, clients and spend by day, segment and currency, reading only month partitions in range."""
    wide_table = Warehouse.temporary(spark).wide
    wide_table.append(Dataset(spark, data_dir).star().wide())
    return spend.by_day_segment_and_currency(wide_table.read(), start_date, end_date)


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, distinct clients and spend by month, city, segment and category, with all subtotals."""
    star = Dataset(spark, data_dir).star()
    return spend.cube(build_wide_in_bounded_tasks(star), star.facts.count())


def rolling_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend per city and category, with rolling totals for the trailing and prior weeks."""
    return spend.rolling_weeks(Dataset(spark, data_dir).star())


def spend_by_historic_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend by each client's city and segment as of the payment time."""
    dataset = Dataset(spark, data_dir)
    return spend.by_historic_segment(
        dataset.payments, dataset.clients, dataset.client_exports
    )


def revalue_at_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per currency at both fixed and daily market exchange rates."""
    dataset = Dataset(spark, data_dir)
    return spend.at_market_rates(dataset.payments, dataset.market_rates)


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by spend."""
    return clients.top_spenders(
        build_client_rows(Dataset(spark, data_dir).star().without_unknown_merchants())
    )


def client_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each client's monthly statements and return their line items with running spend totals."""
    warehouse = Warehouse.temporary(spark)
    clients.write_statements(warehouse, Dataset(spark, data_dir).star())
    columns = [
        "tx_id",
        "client_id",
        "tx_month",
        "line_no",
        "merchant_name",
        "status",
        "amount_rub",
        "running_rub",
    ]
    return warehouse.table(clients.STATEMENTS).read().select(*columns)


def active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly paying clients for each day, along with new and returning clients."""
    return clients.daily_activity(Dataset(spark, data_dir).payments)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly client retention and spend for each registration month cohort."""
    return clients.retention(Dataset(spark, data_dir).star())


def client_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying client from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return clients.value_scores(Dataset(spark, data_dir).star(), AS_OF)


def client_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by spend, with cumulative shares and tier cutoffs at 80 and 95 percent."""
    return clients.spend_concentration(Dataset(spark, data_dir).star())


def client_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying client's spend by currency, category count and top category."""
    return clients.category_mix(Dataset(spark, data_dir).star())


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories that a client pays for within the same month."""
    return clients.frequent_category_sets(Dataset(spark, data_dir).star())


def similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client pairs with at least ten merchants each and at least half of their merchants in common."""
    return clients.lookalikes(Dataset(spark, data_dir).payments)


def duplicate_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each client id to a group of ids that likely belong to the same person."""
    dataset = Dataset(spark, data_dir)
    return clients.group_duplicate_clients(dataset.clients, dataset.client_exports)


def merchant_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the merchant mart: volume, clients, exact ticket size percentiles and decline rate."""
    warehouse = Warehouse.temporary(spark)
    merchants.rebuild_merchant_mart(warehouse, Dataset(spark, data_dir).star())
    return warehouse.table(merchants.MERCHANT_MART).read()


def top_merchants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three merchants by spend per city and category, with their market share."""
    return merchants.market_leaders(Dataset(spark, data_dir).star())


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's monthly spend, month-over-month growth and rank within its category."""
    return merchants.growth_by_month(Dataset(spark, data_dir).star())


def merchant_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each merchant's five most similar merchants by paying client overlap."""
    return merchants.closest_audiences(Dataset(spark, data_dir).payments)


def merchant_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's PageRank in the graph of client transitions between merchants."""
    return merchants.flow_rank(Dataset(spark, data_dir).star())


def merchant_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each merchant to a community based on shared paying clients."""
    return merchants.local_markets(Dataset(spark, data_dir).star())


def decline_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each declined payment to its successful retry within 30 minutes, if any."""
    return risk.retries(Dataset(spark, data_dir).payments)


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive declines per client."""
    return risk.streaks(Dataset(spark, data_dir).payments)


def payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the client's trailing payment counts and spend at each payment, and flag bursts."""
    return risk.velocity(Dataset(spark, data_dir).payments)


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful payments far above their merchant's median ticket size."""
    return risk.outliers(Dataset(spark, data_dir).payments)


def merchant_decline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a merchant's decline rate spikes above its baseline from the previous four weeks."""
    return risk.decline_spikes(Dataset(spark, data_dir).payments)


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying clients per month and category, with subtotals, by merging stored daily sketches."""
    warehouse = Warehouse.temporary(spark)
    estimates.rebuild_audience_sketches(warehouse, Dataset(spark, data_dir).star())
    return estimates.distinct_clients(
        warehouse.table(estimates.AUDIENCE_SKETCHES).read()
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile ticket sizes per city and category."""
    return estimates.ticket_quantiles(Dataset(spark, data_dir).star().wide())


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: merchants with approximately one percent or more of each month's payments."""
    return estimates.heavy_merchants(Dataset(spark, data_dir).payments)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the intersection and union sizes of the paying client sets for each pair of categories."""
    return estimates.audience_overlap(Dataset(spark, data_dir).star())
