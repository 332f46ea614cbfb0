from paystrata.plans.views import publish_views
from paystrata.plans.warehouse import Warehouse
from tests.rows import values
from tests.scale.work import measured, payments, build_star


def test_view_does_not_shuffle_rows_unaffected_by_patches(shuffling):
    warehouse = Warehouse.temporary(shuffling)
    warehouse.fact.append(build_star(payments(shuffling, 5_000)).facts)
    publish_views(warehouse, [warehouse.fact], "unpatched_")
    statement = "SELECT count(*), sum(amount) FROM unpatched_dds.fact_transactions"
    # Disable AQE, which would cancel such a small shuffle before it could be measured.
    shuffling.conf.set("spark.sql.adaptive.enabled", "false")
    with measured(shuffling) as metrics:
        assert values(shuffling.sql(statement)) == [(5_000, "500000.00")]
    assert metrics.shuffled_rows < 500

    warehouse.fact.patch(build_star(payments(shuffling, 2, amount="101")).facts)
    warehouse.fact.patch(build_star(payments(shuffling, 1, amount="105")).facts)
    assert values(shuffling.sql(statement)) == [(5_000, "500006.00")]
