"""Test semi and anti joins against key sets too large to broadcast, using synthetic data."""

from collections import Counter

import pytest
from lapsewatch.functions.calendar import monthly_snapshots
from lapsewatch.operators import joins
from lapsewatch.sources.schemas import TRANSACTION_FEED
from tests.building import write_tables
from tests.test_query_plans import parse_plan_operators, physical_plan


@pytest.fixture
def rows(spark):
    return spark.range(6000, numPartitions=2).selectExpr(
        "id", "int(nullif(id div 2, 7)) AS key"
    )


@pytest.fixture
def keys(spark):
    return spark.range(400, numPartitions=2).selectExpr(
        "nullif(id div 2, 1) * 5 AS key"
    )


@pytest.mark.parametrize("limit", [1, 20, 400])
def test_key_set_matches_semi_and_anti_joins_at_any_prefilter_saturation(
    rows, keys, limit, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    key_set = joins.KeySet.of(keys)
    for filter_fn, join_type in (
        (key_set.matching, "left_semi"),
        (key_set.others, "left_anti"),
    ):
        actual, expected = (
            filter_fn(rows).collect(),
            rows.join(keys, "key", join_type).collect(),
        )
        assert Counter(row.id for row in actual) == Counter(row.id for row in expected)


def test_large_key_set_does_not_shuffle_unmatched_rows(rows, keys, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    key_set = joins.KeySet.of(keys)
    assert key_set.candidates(rows).count() < 500
    assert "Exchange" not in parse_plan_operators(physical_plan(key_set.others(rows)))
