"""Update marts directly from a stream of staged payments and the warehouse's dimensions."""

from pyspark.sql import DataFrame

from paystrata.operators.keyed import anti_join
from paystrata.plans.layers import Star, to_facts
from paystrata.plans.marts import add_to_client_mart, add_to_daily_mart
from paystrata.plans.warehouse import CLIENT_MART, Warehouse
from paystrata.sources.table import Marks
from paystrata.streaming.runner import Pace, read_inbox, run_stream


def _build_star(warehouse: Warehouse, staged: DataFrame) -> Star:
    return Star(
        to_facts(staged, warehouse.rates),
        warehouse.clients.read(),
        warehouse.merchants.read(),
    )


def add_daily_payments(warehouse: Warehouse, staged: DataFrame, marks: Marks) -> None:
    """Merge a micro-batch into the daily mart's aggregates, with no cutoff for late data."""
    add_to_daily_mart(warehouse, _build_star(warehouse, staged), marks)


def maintain_daily_mart(warehouse: Warehouse, inbox: str, pace: Pace = Pace()) -> None:
    """Incrementally update the daily mart, including late-arriving payments. The mart itself is the only state."""
    staged = read_inbox(warehouse.spark, inbox, "transactions_raw", pace)
    run_stream(warehouse, "daily_mart", staged, add_daily_payments, pace)


def add_client_payments(warehouse: Warehouse, staged: DataFrame, marks: Marks) -> None:
    """Merge a micro-batch into the client mart, adding an empty row for each client not yet in the mart."""
    increment = _build_star(warehouse, staged).without_unknown_merchants()
    missing_clients = anti_join(
        increment.clients, warehouse.client_mart.read(), CLIENT_MART.key
    )
    add_to_client_mart(warehouse, increment, marks, missing_clients)


def maintain_client_mart(warehouse: Warehouse, inbox: str, pace: Pace = Pace()) -> None:
    """Incrementally update each client's lifetime metrics. The mart itself is the only state."""
    staged = read_inbox(warehouse.spark, inbox, "transactions_raw", pace)
    run_stream(warehouse, "client_mart", staged, add_client_payments, pace)
