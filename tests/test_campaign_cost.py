"""Test the compute cost of a campaign's drift check and category encoding on synthetic data."""

from datetime import date

from lapsewatch.functions.splits import DEFAULT_SPLIT
from lapsewatch.models.categories import VOCABULARY_SCHEMA, CategoryEncoder
from lapsewatch.monitoring.psi import BASELINE, Sides
from lapsewatch.session import create_small_dataframe
from tests.test_query_plans import physical_plan

OCTOBER = date(2025, 10, 1)


def test_single_date_drift_check_bins_each_training_row_once(spark):
    snapshot_dates = [date(2024, 1, 1), date(2024, 2, 1), date(2025, 9, 1), OCTOBER]
    df = create_small_dataframe(
        spark, [[day] for day in snapshot_dates], "snapshot_date date"
    )
    sides = Sides.by_snapshot(dict.fromkeys(snapshot_dates, 1), DEFAULT_SPLIT, OCTOBER)
    assert [row.side for row in sides.assign(df).collect()] == [
        BASELINE,
        BASELINE,
        str(OCTOBER),
    ]


def test_frequent_categories_are_looked_up_first(spark):
    category_counts = {"a": 20, "b": 900, "c": 50}
    vocabulary_rows = [
        ("region", name, n, n == 900, f"cat__region_{name}")
        for name, n in category_counts.items()
    ]
    encoder = CategoryEncoder(
        create_small_dataframe(spark, vocabulary_rows, VOCABULARY_SCHEMA)
    )
    encoded_df = encoder.with_slot_ids(
        spark.range(3).selectExpr("chr(97 + id) AS region")
    )
    assert "keys: [b,c,a]" in physical_plan(encoded_df)
    assert dict(encoded_df.collect()) == {"a": [0], "b": [1], "c": [2]}
