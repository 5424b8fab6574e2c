"""Test that sketch-based jobs stay within their documented error bounds."""

from datetime import date, timedelta

import numpy as np
import pytest

from lapsewatch.analysis import sketches
from lapsewatch.plain_sql import load_sql
from lapsewatch.plans import analysis, retention
from lapsewatch.retention.risk import RISK_SEGMENTS
from lapsewatch.session import create_small_dataframe
from tests.brute_force import is_near_quantile
from tests.comparing import run_sql


def test_approx_active_clients_within_tolerance(spark, data_dir):
    activity_pdf = (
        run_sql(load_sql("activity_rows"), data_dir)
        .to_pandas()
        .query("kind != 'opening'")
    )
    estimates = analysis.approx_active_clients(spark, data_dir).collect()
    assert len(estimates) == 66
    for row in estimates:
        window_start = row.snapshot_date - timedelta(days=row.window_days)
        client_ids = activity_pdf.client_id[
            (activity_pdf.day >= window_start) & (activity_pdf.day < row.snapshot_date)
        ]
        assert row.activity_rows == len(client_ids)
        assert row.active_clients == pytest.approx(
            client_ids.nunique(), rel=0.05, abs=2
        )


def test_windows_without_activity_report_zero(spark):
    activity_df = create_small_dataframe(
        spark, [(1, date(2024, 1, 10))] * 2, "client_id bigint, day date"
    )
    estimates_df = sketches.active_clients(
        activity_df, [date(2024, 3, 1), date(2025, 1, 1)], [30, 90]
    )
    rows = estimates_df.orderBy("snapshot_date", "window_days").collect()
    assert [row[2:] for row in rows] == [(0, 0), (2, 1), (0, 0), (0, 0)]


def test_approx_feature_quantiles_within_tolerance(spark, data_dir):
    features_pdf = run_sql(load_sql("numeric_cells"), data_dir).to_pandas().dropna()
    values = {
        key: group.to_numpy()
        for key, group in features_pdf.groupby(["split", "feature"]).value
    }
    estimates = analysis.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 9 * len(values)
    for split, feature, decile, value_count, estimate in estimates:
        assert value_count == len(values[split, feature])
        # Floating-point means may differ in the last bit between the two engines.
        nearest = values[split, feature][
            np.abs(values[split, feature] - estimate).argmin()
        ]
        assert estimate == pytest.approx(nearest, rel=1e-12)
        assert is_near_quantile(values[split, feature], nearest, decile / 10)


def test_risk_segments_match_saved_cutoffs(spark, data_dir, outputs):
    segments_pdf = retention.approx_risk_segments(
        spark, data_dir, outputs.path
    ).toPandas()
    cutoffs = outputs.read_report("risk_cutoffs").toPandas().upper_cutoff.to_numpy()
    assert len(segments_pdf) == len(
        run_sql(load_sql("risk_quintiles"), data_dir).drop_null()
    )
    for k, cutoff in enumerate(cutoffs, start=1):
        assert is_near_quantile(segments_pdf.churn_score, cutoff, k / 5)
    segment_indices = np.searchsorted(cutoffs, segments_pdf.churn_score)
    assert segments_pdf.risk_segment.tolist() == [
        RISK_SEGMENTS[i] for i in segment_indices
    ]
    np.testing.assert_array_equal(
        segments_pdf.upper_cutoff, np.append(cutoffs, np.nan)[segment_indices]
    )
