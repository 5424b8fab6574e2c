"""Tests comparing the generic operators with brute-force results on skewed and edge-case data."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id, unix_date

from lapsewatch.functions.calendar import HISTORY, last_days
from lapsewatch.operators import ranking, time_joins
from lapsewatch.operators.duplicates import (
    earliest_per_key,
    latest_per_key,
    with_duplicate_of,
)
from lapsewatch.operators.joins import build_key_prefilter, lookup_join
from lapsewatch.operators.measures import active_days, count, days_since
from lapsewatch.operators.point_in_time import attach_measures
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.session import create_small_dataframe
from tests.building import day

pytestmark = pytest.mark.usefixtures("many_partitions")


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_row_numbers_are_consecutive_across_range_partitions_and_ties(spark):
    rng = random.Random(1)
    rows = [("hot", 0.5, index) for index in range(900)]
    rows += [(rng.choice("abc"), rng.randrange(9) / 9, index) for index in range(300)]
    df = create_small_dataframe(spark, rows, "name string, score double, id int")
    numbered_df = ranking.with_row_numbers(df, ["name"], [desc("score"), "id"])
    expected = Counter()
    for name in ("hot", "a", "b", "c"):
        group = sorted(
            (row for row in rows if row[0] == name), key=lambda row: (-row[1], row[2])
        )
        expected.update(
            (*row, position, len(group)) for position, row in enumerate(group, start=1)
        )
    assert collect_row_counts(numbered_df) == expected


def test_constant_score_does_not_skew_partitions(spark):
    df = spark.range(4000).withColumn("score", lit(0.5))
    numbered_df = ranking.with_row_numbers(df, [], ["score", "id"])
    partition_sizes = [
        row["count"]
        for row in numbered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1000


def test_running_totals_accumulate_across_range_partitions_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "BLOCK_ROWS", 16)
    values = [index * 7 % 5 for index in range(500)]
    rows = [("big", index, value) for index, value in enumerate(values)] + [
        ("one", 0, 3)
    ]
    df = create_small_dataframe(spark, rows, "name string, id int, value bigint")
    totals_df = ranking.with_running_totals(df, ["name"], ["id"], ["value"])
    expected = [
        (*row, running_total, sum(values))
        for row, running_total in zip(rows, accumulate(values))
    ]
    assert collect_row_counts(totals_df) == Counter([*expected, ("one", 0, 3, 3, 3)])


@pytest.mark.parametrize(
    ("rows", "bins", "sizes"),
    [
        (12, 5, [3, 2, 2, 2, 3]),
        (1, 5, [1, 0, 0, 0, 0]),
        (2, 5, [1, 0, 0, 0, 1]),
        (1001, 10, [101] + [100] * 9),
    ],
)
def test_equal_frequency_bin_sizes(spark, rows, bins, sizes):
    numbered_df = spark.range(1, rows + 1).selectExpr(
        "id AS position", f"{rows} AS group_size"
    )
    counts = dict(
        numbered_df.groupBy(ranking.equal_frequency_bin(bins)).count().collect()
    )
    assert [counts.get(bin_number, 0) for bin_number in range(1, bins + 1)] == sizes


@pytest.mark.parametrize("buckets_per_range", [8, 16384])
def test_quantiles_match_numpy(spark, buckets_per_range):
    rng = np.random.default_rng(2)
    columns = {
        "wide": rng.standard_cauchy(1234) * 1e4,
        "crowded": 1e6 + rng.random(1234),
        "tied": rng.integers(-2, 3, 1234).astype(float),
        "gappy": np.where(rng.random(1234) < 0.4, np.nan, rng.random(1234)),
        "constant": np.full(1234, -0.0),
        "empty": np.full(1234, np.nan),
    }
    rows = [
        *zip(*(values.tolist() for values in columns.values())),
        (None,) * len(columns),
    ]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )
    actual = exact_quantiles(df, list(columns), 10, range(11), buckets_per_range)
    assert list(actual) == list(columns)[:-1]
    for name, quantiles in actual.items():
        expected = np.nanquantile(columns[name], np.arange(11) / 10)
        assert [quantiles.at(k) for k in range(11)] == pytest.approx(
            expected, rel=1e-12
        )


def test_quantiles_handle_infinities_and_adjacent_doubles(spark):
    values = [-math.inf, 1.0, math.nextafter(1.0, 2.0), 1.7e308, math.inf]
    df = create_small_dataframe(spark, [(value,) for value in values], "value double")
    (quantiles,) = exact_quantiles(df, ["value"], 4, range(5)).values()
    assert [quantiles.at(k) for k in range(5)] == values


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_lookup_join_matches_regular_join(spark, how, max_broadcast_rows):
    skewed_df = spark.range(600).selectExpr(
        "IF(id < 400, 0, nullif(id % 7, 6)) AS key", "id"
    )
    lookup_df = spark.range(4).selectExpr("id AS key", "id * 10 AS value")
    joined_df = lookup_join(
        skewed_df, lookup_df, ["key"], "id", how, max_broadcast_rows
    )
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", how)
    )


def test_key_prefilter_is_skipped_above_key_limit(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert [build_key_prefilter(keys_df, limit)(df).count() for limit in (3, 2)] == [
        3,
        10,
    ]


def test_deduplicates_by_key_and_flags_duplicates(spark):
    rows = [("a", 2, "x"), ("a", 9, None), ("a", 5, "y"), ("b", 1, "z"), (None, 3, "n")]
    df = create_small_dataframe(
        spark, [*rows, (None, 4, "n")], "key string, id int, value string"
    )
    keyed_df = df.dropna(subset=["key"])
    assert set(collect_row_counts(latest_per_key(keyed_df, ["key"], "id"))) == {
        rows[1],
        rows[3],
    }
    assert set(collect_row_counts(earliest_per_key(keyed_df, ["key"], "id"))) == {
        rows[0],
        rows[3],
    }
    duplicates_df = with_duplicate_of(df, ["key"], "id", "first").dropna(
        subset=["first"]
    )
    assert set(collect_row_counts(duplicates_df.select("id", "first"))) == {
        (9, 2),
        (5, 2),
    }


@pytest.fixture(scope="module")
def timeline():
    """Return irregularly spaced events and daily anchors as (client ID, day offset) pairs."""
    rng = random.Random(3)
    events = [(rng.randrange(6), rng.randrange(-200, 200)) for _ in range(25)] * 2
    anchors = [
        (client_id, offset) for client_id in range(7) for offset in range(-220, 220)
    ]
    return events, anchors


def make_client_dates_df(spark, rows, date_col):
    pairs = [(client_id, day(offset)) for client_id, offset in rows]
    return create_small_dataframe(spark, pairs, f"client_id bigint, {date_col} date")


def test_inactivity_flag_at_every_day_offset(spark, timeline):
    events, anchors = timeline
    labelled_df = time_joins.with_inactivity_flag(
        make_client_dates_df(spark, anchors, "snapshot_date"),
        make_client_dates_df(spark, events, "day"),
        60,
        "silent",
    )
    assert collect_row_counts(labelled_df) == Counter(
        (
            client_id,
            day(offset),
            int(
                not any(
                    event_client == client_id and offset < event_day <= offset + 60
                    for event_client, event_day in events
                )
            ),
        )
        for client_id, offset in anchors
    )


@pytest.mark.parametrize("stray", [[], [(0, 2_000_000)]], ids=["near", "far-off"])
def test_measures_at_irregular_snapshots(spark, timeline, stray):
    events, daily_anchors = timeline
    anchors = [
        (client_id, offset)
        for client_id, offset in daily_anchors
        if offset % 7 in (0, 1) or offset % 31 == 0
    ] + stray
    measures = {
        "events": count(last_days(90)),
        "dates": active_days(last_days(150)),
        "recency": days_since(HISTORY),
    }
    result_df = attach_measures(
        make_client_dates_df(spark, anchors, "snapshot_date"),
        sorted({day(offset) for _, offset in anchors}),
        [(make_client_dates_df(spark, events, "day"), measures)],
    )
    expected = Counter()
    for client_id, offset in anchors:
        ages = [
            offset - event_day
            for event_client, event_day in events
            if event_client == client_id and event_day < offset
        ]
        recent_count = sum(age <= 90 for age in ages)
        distinct_days = {age for age in ages if age <= 150}
        expected[
            client_id,
            day(offset),
            recent_count,
            len(distinct_days),
            min(ages, default=None),
        ] += 1
    assert collect_row_counts(result_df) == expected


def test_as_of_join_includes_same_day_and_excludes_future_rows(spark, timeline):
    events, anchors = timeline
    left_df = make_client_dates_df(spark, anchors * 2, "asked").withColumn(
        "id", unix_date("asked")
    )
    history_df = make_client_dates_df(spark, set(events), "snapshot_date")
    joined_df = time_joins.as_of_join(left_df, "asked", "id", history_df).drop("id")

    def get_latest_offset(client_id: int, offset: int) -> int | None:
        return max(
            (
                event_day
                for event_client, event_day in events
                if event_client == client_id and event_day <= offset
            ),
            default=None,
        )

    expected = Counter(
        (client_id, day(offset), day(get_latest_offset(client_id, offset)))
        for client_id, offset in anchors * 2
    )
    assert collect_row_counts(joined_df) == expected
