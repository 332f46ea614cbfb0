"""Load all warehouse layers from a stream of staged payments."""

from contextlib import nullcontext

from pyspark.sql import DataFrame

from paystrata.operators.keyed import semi_join
from paystrata.operators.loads import are_new_ids, insert_if_absent, range_filter
from paystrata.plans import marts
from paystrata.plans.fact import load_facts_by_key
from paystrata.plans.jobs import run_checks
from paystrata.plans.warehouse import FACT, Warehouse
from paystrata.plans.wide import load_wide_rows_by_key
from paystrata.quality.gates import Check
from paystrata.scratch import pinned
from paystrata.session import run_in_parallel
from paystrata.sources.table import Marks
from paystrata.streaming.runner import Pace, read_inbox, run_stream


def load_delivery(warehouse: Warehouse, staged: DataFrame) -> None:
    """Load one batch into all layers by key, so that replays and out-of-order ids are safe.

    The wide table load receives all of the batch's facts, new or not, because an earlier attempt may have
    failed right after the fact load. If all ids are new, these are just the newly appended fact rows.
    """
    fact = warehouse.fact
    in_range = range_filter(staged, "tx_id")
    base_version = fact.version().number
    all_ids_new = are_new_ids(fact, staged, in_range)
    run_in_parallel(
        warehouse.spark,
        lambda: insert_if_absent(warehouse.staging, staged),
        lambda: load_facts_by_key(warehouse, staged),
    )
    star = warehouse.star()
    matched_facts = semi_join(star.facts.filter(in_range), staged, FACT.key)
    with (
        nullcontext(fact.appended_since(base_version))
        if all_ids_new
        else pinned(matched_facts)
    ) as batch_facts:
        run_in_parallel(
            warehouse.spark,
            lambda: load_wide_rows_by_key(
                warehouse, star.with_facts(batch_facts), in_range
            ),
            lambda: marts.sync_daily_mart(warehouse),
            lambda: marts.sync_client_mart(warehouse),
        )


def maintain_warehouse(
    warehouse: Warehouse,
    inbox: str,
    pace: Pace = Pace(),
    strict: bool = True,
    check_every: int = 10,
) -> list[Check]:
    """Update the staging, fact, mart and wide tables from the staged payments that arrive in ``inbox``.

    Cross-layer checks scan the full history, so they run only when the stream ends and, while it runs
    continuously, every ``check_every`` batches. Periodic checks are recorded but do not stop the stream.
    """

    def load_and_check(warehouse: Warehouse, staged: DataFrame, marks: Marks) -> None:
        load_delivery(warehouse, staged)
        (batch_number,) = marks.values()
        if pace.every and batch_number % check_every == 0:
            run_checks(warehouse, strict=False)

    warehouse.open_tables()
    staged = read_inbox(warehouse.spark, inbox, "transactions_raw", pace)
    run_stream(warehouse, "warehouse", staged, load_and_check, pace)
    return run_checks(warehouse, strict=strict)
