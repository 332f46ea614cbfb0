import pytest

from paystrata.operators.sizing import TASK_ROWS_SETTING
from paystrata.plans.warehouse import WIDE
from paystrata.plans.wide import WIDE_QUARANTINE, load_new_wide_rows
from tests.rows import column
from tests.scale.work import measured, payments, build_star, build_dimension_warehouse
from tests.stops import Stopped, stopping_at_publish


def test_large_interrupted_load_resumes_with_one_shuffle(session):
    session.conf.set(TASK_ROWS_SETTING, "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    star = build_star(payments(session, 50_000, amount="nullif(id, 0)"), clients=20_000)
    warehouse = build_dimension_warehouse(star)
    with stopping_at_publish(table=WIDE.name), pytest.raises(Stopped):
        load_new_wide_rows(warehouse, star)
    with measured(session) as metrics:
        load_new_wide_rows(warehouse, star)
    assert column(warehouse.wide.read(), "tx_id") == list(range(2, 50_001))
    assert column(warehouse.table(WIDE_QUARANTINE).read(), "tx_id") == [1]
    assert metrics.shuffled_rows < 1.5 * 50_000 + 3 * 20_000
