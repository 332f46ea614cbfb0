"""Scheduled jobs. Each loads its tables, then reconciles the stored data and logs the results.

A failed reconciliation does not roll back the load. With ``strict=True`` (the default), the job raises
``CheckFailed`` so that the scheduler sees the failure; otherwise it is only reported in the result.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from paystrata.functions.measures import spend_amount
from paystrata.functions.times import load_time
from paystrata.operators.increments import REFRESH_WINDOW_DAYS, window_start
from paystrata.plans import marts
from paystrata.plans.corrections import release_corrections, restate_corrected_wide_rows
from paystrata.plans.dimensions import load_dimensions
from paystrata.plans.fact import load_new_facts, release_quarantine, repair_fact
from paystrata.plans.layers import Star
from paystrata.plans.staging import stage_payments
from paystrata.plans.warehouse import Warehouse
from paystrata.plans.wide import load_new_wide_rows, repair_wide
from paystrata.quality.gates import Check, enforce
from paystrata.quality.reconcile import aggregate_totals
from paystrata.schemas import FLAG, TEXT, TIME, schema
from paystrata.session import run_in_parallel, create_literal_df
from paystrata.sources.table import TableLayout, Marks

CHECK_LOG = TableLayout(
    "ops.check_log",
    schema(check_name=TEXT, passed=FLAG, detail=TEXT, checked_at=TIME),
    sort_by=("checked_at",),
    defaults={"checked_at": load_time},
)
# The metrics that must be equal for each check to pass, prefixed with their layer.
STAR_CHECK = {"staging and fact row counts": ("staged_rows", "fact_rows")}
MARTS_CHECK = {"fact and mart totals": ("fact_rub", "daily_rub", "client_rub")}
WIDE_CHECK = {"fact and wide row counts": ("fact_rows", "wide_rows")}
ALL_CHECKS = STAR_CHECK | MARTS_CHECK | WIDE_CHECK


@dataclass(frozen=True)
class JobResult:
    """The number of rows a job added to each table, and its check results."""

    added: Mapping[str, int]
    checks: list[Check]

    @property
    def passed(self) -> bool:
        return all(check.passed for check in self.checks)

    @property
    def figures(self) -> dict[str, object]:
        """All row counts and totals for the run, keyed by metric name."""
        return {
            **self.added,
            **{
                name: value
                for check in self.checks
                for name, value in check.measures.items()
            },
        }


def record_checks(
    warehouse: Warehouse, checks: list[Check], strict: bool
) -> list[Check]:
    """Append check results to the check log and, if ``strict``, raise on any failure."""
    log_rows = [
        (check.name, check.passed, check.detail, load_time()) for check in checks
    ]
    warehouse.table(CHECK_LOG).append(
        create_literal_df(warehouse.spark, CHECK_LOG.schema, log_rows)
    )
    if strict:
        enforce(checks)
    return checks


def run_checks(
    warehouse: Warehouse,
    check_specs: Mapping[str, tuple[str, ...]] = ALL_CHECKS,
    strict: bool = True,
    **overrides: DataFrame,
) -> list[Check]:
    """Evaluate checks in one query that scans each layer once, and log them. ``overrides`` replace stored layers."""
    one = lit(1)
    required_metrics = {name for metrics in check_specs.values() for name in metrics}
    layer_metrics = {
        "staged": (warehouse.staging, dict(staged_rows=one)),
        "fact": (warehouse.fact, dict(fact_rows=one, fact_rub=spend_amount())),
        "daily": (warehouse.daily_mart, dict(daily_rub=col("sum_rub"))),
        "client": (warehouse.client_mart, dict(client_rub=col("total_rub"))),
        "wide": (warehouse.wide, dict(wide_rows=one)),
    }
    metric_dfs = []
    for layer, (table, metrics) in layer_metrics.items():
        if metric_cols := [
            expr.alias(name)
            for name, expr in metrics.items()
            if name in required_metrics
        ]:
            metric_dfs.append(
                (overrides[layer] if layer in overrides else table.read()).select(
                    *metric_cols
                )
            )
    totals = aggregate_totals(*metric_dfs).first()
    checks = [
        Check.of_equal(check, {name: totals[name] for name in metrics})
        for check, metrics in check_specs.items()
    ]
    return record_checks(warehouse, checks, strict)


def run_star(
    warehouse: Warehouse,
    client_exports: DataFrame,
    merchant_exports: DataFrame,
    staged: DataFrame | None = None,
    strict: bool = True,
) -> JobResult:
    """Load both dimensions, then the fact table from ``staged`` (default: the staging table), and reconcile counts."""
    warehouse.open_tables()
    staged = warehouse.staging.read() if staged is None else staged
    new_clients, new_merchants = load_dimensions(
        warehouse, client_exports, merchant_exports
    )
    added = dict(
        new_clients=new_clients,
        new_merchants=new_merchants,
        new_facts=load_new_facts(warehouse, staged),
    )
    return JobResult(added, run_checks(warehouse, STAR_CHECK, strict, staged=staged))


def _refresh_daily(
    warehouse: Warehouse,
    star: Star,
    as_of: date,
    window_days: int | None,
    marks: Marks | None = None,
) -> int:
    is_initial_load = warehouse.table(marts.DAILY_WITHHELD).version().number == 0
    if window_days is None or is_initial_load:
        return marts.rebuild_daily_mart(warehouse, star, marks)
    return marts.refresh_daily_window(warehouse, star, as_of, window_days, marks)


def _refresh_daily_if_stale(
    warehouse: Warehouse, star: Star, as_of: date, window_days: int | None
) -> int:
    """Refresh the daily mart, unless the stored star schema and the window are unchanged since the last refresh."""
    if window_days is None:
        return _refresh_daily(warehouse, star, as_of, None)
    sources = warehouse.fact, warehouse.clients, warehouse.merchants
    marks = {
        f"window.{source.layout.name}": source.version().number for source in sources
    }
    marks["window.start"] = window_start(as_of, window_days).toordinal()
    if marks.items() <= warehouse.table(marts.DAILY_WITHHELD).version().marks.items():
        return 0
    return _refresh_daily(warehouse, star, as_of, window_days, marks)


def run_marts(
    warehouse: Warehouse,
    as_of: date,
    window_days: int | None = REFRESH_WINDOW_DAYS,
    star: Star | None = None,
    strict: bool = True,
) -> JobResult:
    """Refresh the daily mart's window, rebuild the client mart, and reconcile their totals with the fact table.

    The first run, or ``window_days=None``, triggers a full refresh. ``star`` defaults to the stored star schema.
    """
    warehouse.open_tables()
    star = star or warehouse.star()
    withheld_groups, client_rows = run_in_parallel(
        warehouse.spark,
        lambda: _refresh_daily(warehouse, star, as_of, window_days),
        lambda: marts.rebuild_client_mart(warehouse, star),
    )
    added = dict(withheld_groups=withheld_groups, client_rows=client_rows)
    return JobResult(added, run_checks(warehouse, MARTS_CHECK, strict, fact=star.facts))


def run_wide(
    warehouse: Warehouse, star: Star | None = None, strict: bool = True
) -> JobResult:
    """Append new facts from ``star`` (default: the stored star schema) to the wide table and reconcile counts."""
    warehouse.open_tables()
    star = star or warehouse.star()
    added = dict(new_wide_rows=load_new_wide_rows(warehouse, star))
    return JobResult(added, run_checks(warehouse, WIDE_CHECK, strict, fact=star.facts))


def run_cycle(
    warehouse: Warehouse,
    as_of: date,
    window_days: int | None = REFRESH_WINDOW_DAYS,
    staged: DataFrame | None = None,
    strict: bool = True,
) -> JobResult:
    """Load newly staged payments into the fact table, both marts and the wide table, then run all checks.

    Each step derives its pending work from the stored tables, so the cycle can be rerun to recover
    from a failure at any point.
    """
    warehouse.open_tables()
    staged = warehouse.staging.read() if staged is None else staged
    new_facts = load_new_facts(warehouse, staged)
    star = warehouse.star()
    withheld_groups, _, new_wide_rows = run_in_parallel(
        warehouse.spark,
        lambda: _refresh_daily_if_stale(warehouse, star, as_of, window_days),
        lambda: marts.sync_client_mart(warehouse),
        lambda: load_new_wide_rows(warehouse, star),
    )
    added = dict(
        new_facts=new_facts,
        new_wide_rows=new_wide_rows,
        withheld_groups=withheld_groups,
    )
    return JobResult(added, run_checks(warehouse, strict=strict, staged=staged))


def run_hour(
    warehouse: Warehouse,
    as_of: date,
    payments: DataFrame | None,
    client_exports: DataFrame,
    merchant_exports: DataFrame,
    window_days: int | None = REFRESH_WINDOW_DAYS,
    strict: bool = True,
) -> JobResult:
    """Stage any ``payments``, load both dimensions, then run the cycle, so new clients' payments load in the same run.

    Staging is not idempotent: pass ``payments=None`` when retrying a run that has already staged them.
    """
    warehouse.open_tables()
    new_staged, (new_clients, new_merchants) = run_in_parallel(
        warehouse.spark,
        lambda: 0 if payments is None else stage_payments(warehouse, payments),
        lambda: load_dimensions(warehouse, client_exports, merchant_exports),
    )
    cycle_result = run_cycle(warehouse, as_of, window_days, strict=strict)
    added = dict(
        new_staged=new_staged, new_clients=new_clients, new_merchants=new_merchants
    )
    return JobResult({**added, **cycle_result.added}, cycle_result.checks)


def run_repair(
    warehouse: Warehouse, staged: DataFrame | None = None, strict: bool = True
) -> JobResult:
    """Bring all layers back in sync after a failed check, then rerun all checks.

    Releases quarantined payments and corrections that are now valid, backfills payments skipped by a watermark,
    propagates them to the wide table, and rebuilds both marts. This scans the full history.
    """
    warehouse.open_tables()
    staged = warehouse.staging.read() if staged is None else staged
    added = dict(
        released_facts=release_quarantine(warehouse),
        skipped_facts=repair_fact(warehouse, staged),
    )
    added["released_corrections"] = release_corrections(warehouse)
    restate_corrected_wide_rows(warehouse)
    added["new_wide_rows"], _, _ = run_in_parallel(
        warehouse.spark,
        lambda: repair_wide(warehouse),
        lambda: marts.sync_daily_mart(warehouse, rebuild=True),
        lambda: marts.sync_client_mart(warehouse, rebuild=True),
    )
    return JobResult(added, run_checks(warehouse, strict=strict, staged=staged))
