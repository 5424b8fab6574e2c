"""Query plan tests for the cost of logistic scoring and score explanations on synthetic data."""

import re

import pytest

from lapsewatch.models.categories import CategoryEncoder, fit_vocabulary
from lapsewatch.models.churn_model import LOGISTIC, ChurnModel
from lapsewatch.models.logistic import LogisticScorer
from lapsewatch.models.numeric import Scaling
from lapsewatch.models.preprocessing import Preprocessor
from lapsewatch.models.reasons import compute_top_reasons
from tests.test_query_plans import physical_plan

MEAN = 12.375


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(40, numPartitions=1).selectExpr(
        "id AS client_id",
        "DATE '2024-01-01' AS snapshot_date",
        "id AS signal",
        "'a' AS region",
    )


@pytest.fixture(scope="module")
def model(rows):
    encoder = CategoryEncoder(fit_vocabulary(rows, ["region"]))
    preprocessor = Preprocessor([Scaling("signal", 0, 1.0, MEAN, 2.0)], encoder)
    return ChurnModel(LOGISTIC, preprocessor, LogisticScorer([1.0, 0.5, -0.5]))


def test_encoding_runs_outside_interpreted_aggregate(model, rows):
    plan_nodes = re.split(
        r"^\(\d+\) ", physical_plan(model.score(rows)), flags=re.MULTILINE
    )
    (encoding_node,) = (node for node in plan_nodes if str(MEAN) in node)
    assert "aggregate(" not in encoding_node


def test_top_reasons_encode_score_and_rank_each_row_once(model, rows):
    reasons_df = compute_top_reasons(model, rows, 0.5, reasons=3)
    plan = physical_plan(reasons_df)
    assert [
        plan.count(fragment) for fragment in (str(MEAN), "aggregate(", "sort_array(")
    ] == [1, 1, 1]
    expected = [
        (client_id, "signal", (client_id - MEAN) / 2) for client_id in range(13, 40)
    ]
    assert (
        reasons_df.select("client_id", "feature", "contribution").collect() == expected
    )
