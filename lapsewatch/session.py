"""Helpers for Spark session setup, checkpointing and concurrent actions."""

import os
import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "lapsewatch",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Create a SparkSession for the jobs. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # The feature table alone generates more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names, which all executors can reach.

    Only a local session may go without one; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lapsewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the workers' ``PYTHONPATH`` in local mode.

    On a cluster the package is installed, or shipped with ``--py-files``.
    """
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame, e.g. of model parameters, via Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
