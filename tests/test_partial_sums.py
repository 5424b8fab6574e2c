"""Tests for merging per-task partial sums."""

import numpy as np
import pytest

from lapsewatch.models import inputs


@pytest.mark.parametrize(("tasks", "fan_in"), [(1, 64), (5, 64), (5, 2)])
def test_sum_over_batches_collects_one_vector_for_any_task_count(
    spark, monkeypatch, tasks, fan_in
):
    df = spark.range(100, numPartitions=tasks)
    collected = []
    original_collect = type(df).collect

    def spy_collect(self):
        collected.append(original_collect(self))
        return collected[-1]

    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    monkeypatch.setattr(inputs, "MERGE_FAN_IN", fan_in)
    monkeypatch.setattr(type(df), "collect", spy_collect)
    assert inputs.sum_over_batches(df, tasks, 2, count_and_sum).tolist() == [100, 4950]
    assert list(map(len, collected)) == [1]
