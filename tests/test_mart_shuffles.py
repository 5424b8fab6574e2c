"""Test which columns are shuffled when building feature mart snapshots."""

import re
from datetime import date

from lapsewatch.features.mart import build_mart
from lapsewatch.sources.tables import BankTables
from tests.test_query_plans import physical_plan

SEPTEMBER = date(2025, 9, 1)
OCTOBER = date(2025, 10, 1)


def shuffled_columns(df) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df))
    return set(re.findall(r"(\w+)#\d+", "".join(exchange_inputs)))


def test_single_snapshot_does_not_shuffle_period_and_matches_full_mart(
    spark, data_dir, mart
):
    snapshot_df = build_mart(BankTables(spark, data_dir), [OCTOBER])
    assert shuffled_columns(snapshot_df) & {"client_id", "period"} == {"client_id"}
    expected_df = mart.filter(mart.snapshot_date == OCTOBER)
    assert snapshot_df.dtypes == expected_df.dtypes
    assert sorted(snapshot_df.collect()) == sorted(expected_df.collect())


def test_clients_are_expanded_to_snapshots_after_shuffle(spark, data_dir):
    mart_df = build_mart(BankTables(spark, data_dir), [SEPTEMBER, OCTOBER])
    assert shuffled_columns(mart_df) & {"region", "snapshot_date"} == {"region"}
