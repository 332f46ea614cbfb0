"""An example dataset, small enough to check by hand. All people and payments are synthetic."""

import shutil
from datetime import date
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from paystrata.plans.jobs import run_cycle
from paystrata.plans.warehouse import Warehouse
from tests.rows import create_df

TODAY = date(2026, 10, 10)

CLIENTS = [
    (1, "Клиент 1", "Москва", "mass", "2020-01-01"),
    (2, "Клиент 2", "Казань", "vip", "2021-06-15"),
    (3, "Клиент 3", "Москва", "premium", "2023-02-28"),
    (4, "Клиент 4", "Казань", "mass", "2024-12-05"),
]
MERCHANTS = [(1, "Магазин 1", "Продукты"), (2, "Магазин 2", "Кафе")]


def payment(
    tx_id,
    client=1,
    merchant=1,
    amount="100.00",
    currency="RUB",
    status="success",
    at="2026-10-10 12:00:00",
    loaded="2026-10-10 13:00:00",
):
    """Build a row for the staging table."""
    return (tx_id, client, merchant, amount, currency, status, at, loaded)


PAYMENTS = [
    payment(1, 1, 1, "10.00", at="2026-10-03 00:00:00"),
    payment(2, 1, 1, "10.01", at="2026-10-03 23:59:59.999999"),
    payment(3, 1, 1, "50.00", status="declined", at="2026-10-03 12:00:00"),
    payment(4, 2, 2, "12.34", "USD", at="2026-10-10 09:00:00"),
    payment(5, 2, 2, "20.00", "EUR", at="2026-10-10 10:00:00"),
    payment(6, 3, 2, "30.00", status="declined", at="2026-10-09 08:00:00"),
    payment(7, 2, 2, "40.00", "GBP", "pending", at="2026-10-10 11:00:00"),
    payment(9, 2, 1, "15.00", at="2026-10-11 00:30:00"),
]
DAILY_MART = [
    ("2026-10-03", "Москва", "Продукты", 3, 2, 1, "20.01", "10.01", "33.33"),
    ("2026-10-09", "Москва", "Кафе", 1, 0, 1, "0.00", None, "100.00"),
    ("2026-10-10", "Казань", "Кафе", 3, 2, 0, "3110.60", "1555.30", "0.00"),
    ("2026-10-11", "Казань", "Продукты", 1, 1, 0, "15.00", "15.00", "0.00"),
]
CLIENT_MART = [
    (
        1,
        "Клиент 1",
        "Москва",
        "mass",
        3,
        "20.01",
        "10.01",
        "33.33",
        "2026-10-03 23:59:59.999999",
    ),
    (
        2,
        "Клиент 2",
        "Казань",
        "vip",
        4,
        "3125.60",
        "1041.87",
        "0.00",
        "2026-10-11 00:30:00",
    ),
    (
        3,
        "Клиент 3",
        "Москва",
        "premium",
        1,
        "0.00",
        None,
        "100.00",
        "2026-10-09 08:00:00",
    ),
    (4, "Клиент 4", "Казань", "mass", 0, "0.00", None, None, None),
]


def stage(warehouse: Warehouse, *payments) -> None:
    warehouse.staging.append(create_df(warehouse.spark, "transactions_raw", payments))


class WarehouseRoots(NamedTuple):
    staged: Path
    loaded: Path


def copy_warehouse(
    spark: SparkSession, source_root: Path, target_root: Path
) -> Warehouse:
    return Warehouse(spark, shutil.copytree(source_root, target_root))


def build_warehouses(spark: SparkSession, base_dir: Path) -> WarehouseRoots:
    roots = WarehouseRoots(base_dir / "staged", base_dir / "loaded")
    warehouse = Warehouse(spark, roots.staged)
    warehouse.clients.append(create_df(spark, "dim_client", CLIENTS))
    warehouse.merchants.append(create_df(spark, "dim_merchant", MERCHANTS))
    stage(warehouse, *PAYMENTS)
    run_cycle(copy_warehouse(spark, roots.staged, roots.loaded), TODAY)
    return roots
