"""End-to-end pipeline from the source tables to the drift report."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.columns import KEY_COLUMNS, SCORE_COL, TARGET_COL
from lapsewatch.functions.calendar import FIRST_SNAPSHOT, LAST_SNAPSHOT
from lapsewatch.functions.splits import DEFAULT_SPLIT, TimeSplit
from lapsewatch.plans import steps
from lapsewatch.plans.mart import feature_mart
from lapsewatch.plans.retention import SEGMENT_TABLE
from lapsewatch.sources.outputs import OutputStore
from lapsewatch.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


def retention_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    include_boosted: bool = False,
    start_over: bool = False,
    first_snapshot: date = FIRST_SNAPSHOT,
    last_snapshot: date = LAST_SNAPSHOT,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Build and check the mart, train, segment the test period, plan the experiment, report drift.

    Stages exchange data only through ``output_dir``, so a rerun with the same arguments skips
    completed stages. Use ``start_over`` when the input tables have been modified in place.
    """
    output_store = OutputStore(spark, output_dir)
    path = output_store.path
    snapshot_range = (first_snapshot, last_snapshot)
    stages = {
        "mart": lambda: feature_mart(spark, data_dir, path, *snapshot_range),
        "quality": lambda: steps.check_mart(spark, path),
        "training": lambda: steps.train(
            spark, path, split=split, include_boosted=include_boosted
        ),
        "segmentation": lambda: steps.segment(spark, path),
        "experiment": lambda: steps.plan_experiment(spark, path),
        "drift": lambda: steps.monitor(spark, path, split=split),
    }
    dates = [str(day) for day in (*snapshot_range, split.train_end, split.valid_end)]
    arguments = {
        "data_dir": data_dir,
        "include_boosted": include_boosted,
        "dates": dates,
    }
    run_stages(
        VersionedFolder(spark, f"{output_store.path}/progress"),
        stages,
        arguments,
        start_over,
    )
    decision_cols = [
        SCORE_COL,
        "risk_segment",
        "business_segment",
        "recommended_action",
    ]
    segments_df = output_store.read_table(SEGMENT_TABLE)
    return segments_df.select(*KEY_COLUMNS, TARGET_COL, "value_segment", *decision_cols)


def run_stages(
    checkpoints: VersionedFolder,
    stages: Mapping[str, Callable[[], Any]],
    arguments: Mapping[str, Any],
    start_over: bool = False,
) -> None:
    """Run stages in order, skipping those checkpointed as complete for the same ``arguments``."""
    last_checkpoint = next(checkpoints.history(), None)
    if (
        start_over
        or last_checkpoint is None
        or last_checkpoint.notes["arguments"] != arguments
    ):
        checkpoints.note(arguments=arguments, finished=[])
    finished_stages = checkpoints.latest().notes["finished"]
    for name, run_stage in stages.items():
        if name in finished_stages:
            logger.info("Keeping finished stage %s", name)
            continue
        logger.info("Running stage %s", name)
        run_stage()
        finished_stages.append(name)
        checkpoints.note(arguments=arguments, finished=finished_stages)
