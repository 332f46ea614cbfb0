import re

from paystrata import scratch
from paystrata.models.recommendations import recommend
from paystrata.operators.sizing import TASK_ROWS_SETTING
from tests.rows import get_query_plan, values
from tests.scale.work import payments, build_star


def find_broadcast_subplans(plan) -> list[str]:
    if plan.nodeName() == "BroadcastExchange":
        return [plan.toString()]
    children = plan.children()
    return [
        subplan
        for i in range(children.size())
        for subplan in find_broadcast_subplans(children.apply(i))
    ]


def test_exploded_client_lists_are_not_broadcast(session):
    paid_pairs_df = session.range(600).selectExpr(
        "id % 20 AS client_id", "id div 2 AS merchant_id"
    )
    recommendations_df = recommend(paid_pairs_df)
    subplans = find_broadcast_subplans(
        recommendations_df._jdf.queryExecution().executedPlan().initialPlan()
    )
    assert not [subplan for subplan in subplans if "explode" in subplan]
    assert recommendations_df.count() == 100


def test_clients_and_merchants_above_task_row_limit_are_not_broadcast(
    session, monkeypatch
):
    staged_df = payments(
        session, 900, client_id="id div 3", merchant_id="id div 15 * 5 + id % 5"
    )
    star = build_star(staged_df, clients=300, merchants=300)
    plans = []
    original_write = scratch._write_and_reread
    expected = values(recommend(star.paid_pairs()))

    def record_plan_and_write(df, *args):
        plans.append(get_query_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_write_and_reread", record_plan_and_write)
    session.conf.set(TASK_ROWS_SETTING, "299")
    recommendations_df = recommend(star.paid_pairs())
    join_keys = set(
        re.findall(
            r"BroadcastHashJoin.*\nLeft keys.*?: \[(\w+)",
            "".join([*plans, get_query_plan(recommendations_df)]),
        )
    )
    assert join_keys == {"label", "market"}
    assert values(recommendations_df) == expected
