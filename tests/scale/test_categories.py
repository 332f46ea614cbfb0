from paystrata.models.categories import inferred_categories
from paystrata.operators.sizing import TASK_ROWS_SETTING
from tests.rows import values
from tests.scale.work import measured, payments, build_star


def test_merchant_scores_are_not_shuffled(shuffling):
    star = build_star(
        payments(shuffling, 12_000, merchant_id="id % 400"), merchants=400
    )
    predictions_df = inferred_categories(star)
    with measured(shuffling) as metrics:
        assert len(predictions_df.collect()) == 400
    assert metrics.shuffled_rows < 400 * 40 / 2


def test_salting_skewed_merchant_preserves_predictions(session):
    star = build_star(
        payments(session, 600, merchant_id="if(id < 300, 0, id % 7)", amount="id")
    )

    def collect_predictions():
        predictions_df = inferred_categories(star)
        return values(
            predictions_df.selectExpr(
                "merchant_id", "tx_count", "predicted_category", "round(confidence, 6)"
            )
        )

    unsalted_predictions = collect_predictions()
    session.conf.set(TASK_ROWS_SETTING, "40")
    assert collect_predictions() == unsalted_predictions
