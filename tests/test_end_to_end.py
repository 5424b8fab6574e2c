"""Test interrupting and resuming the end-to-end pipeline."""

from datetime import date

import pytest
from lapsewatch.functions.splits import TimeSplit
from lapsewatch.models.churn_model import STANDARD_MODELS
from lapsewatch.plans.end_to_end import retention_end_to_end, run_stages

PERIOD = {
    "first_snapshot": date(2023, 11, 1),
    "last_snapshot": date(2025, 9, 1),
    "split": TimeSplit(date(2024, 12, 1), date(2025, 6, 1)),
}


def interrupt(*arguments):
    raise InterruptedError


def test_changed_arguments_or_start_over_rerun_all_stages(outputs):
    executed_stages = []
    stages = {
        "a": lambda: executed_stages.append("a"),
        "b": lambda: executed_stages.append("b"),
    }
    progress_dir = outputs.table_folder("progress")
    run_stages(progress_dir, stages, {"input": "x"})
    run_stages(progress_dir, stages, {"input": "x"})
    assert executed_stages == ["a", "b"]
    run_stages(progress_dir, stages, {"input": "y"})
    run_stages(progress_dir, stages, {"input": "y"}, start_over=True)
    assert executed_stages == ["a", "b"] * 3


def test_interrupted_first_stage_does_not_reuse_stale_progress(outputs):
    executed_stages = []
    progress_dir = outputs.table_folder("progress")
    run_stages(progress_dir, {"a": lambda: None}, {})
    with pytest.raises(InterruptedError):
        run_stages(progress_dir, {"a": interrupt}, {}, start_over=True)
    run_stages(progress_dir, {"a": lambda: executed_stages.append("a")}, {})
    assert executed_stages == ["a"]
