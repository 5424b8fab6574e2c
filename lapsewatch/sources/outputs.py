"""Job output storage: Parquet tables, CSV reports and saved models under one root directory."""

import uuid
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsewatch.session import materialize, run_concurrently, get_shared_dir
from lapsewatch.sources import files
from lapsewatch.sources.csv_files import read_csv, write_csv
from lapsewatch.sources.versions import VersionedFolder


class OutputStore:
    """Reads and writes versioned job outputs under a root directory.

    Without a path, a new directory in the session's shared scratch space is used. This suits
    callers that only need the DataFrame a job returns; pass a path to retain the outputs.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"

    def table_folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/tables/{name}")

    def report_folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/reports/{name}")

    def model_folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/models/{name}")

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.path}/streams/{name}"

    def write_table(self, name: str, df: DataFrame, **metadata: Any) -> DataFrame:
        """Replace a table with ``df`` and return the data read back from storage."""
        with self.table_folder(name).new_version(
            schema=df.schema.jsonValue(), **metadata
        ) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables atomically: readers see all old versions or all new versions."""
        commit_marker = f"_commits/{uuid.uuid4().hex}.json"
        write = partial(self.write_table, commits_with=f"../{commit_marker}")
        run_concurrently(
            self.spark, *(partial(write, name, df) for name, df in tables.items())
        )
        files.write_json(
            self.spark, f"{self.path}/tables/{commit_marker}", list(tables)
        )

    def read_table(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        version = self.table_folder(name).latest()
        schema = StructType.fromJson(version.notes["schema"])
        return self.spark.read.schema(schema).parquet(version.path)

    def write_report(
        self, name: str, summary_df: DataFrame, *sort_cols: Column | str
    ) -> DataFrame:
        """Replace a report with a single sorted CSV file and return its materialized rows.

        Reports are human-readable summaries. Write anything with a row per client as a table.
        """
        report_df = materialize(summary_df).coalesce(1)
        return self._write_csv(
            name, report_df.sortWithinPartitions(*sort_cols) if sort_cols else report_df
        )

    def write_long_report(
        self, name: str, materialized_df: DataFrame, *sort_cols: Column | str
    ) -> DataFrame:
        """Replace a report whose size depends on the data, writing as many CSV files as needed."""
        return self._write_csv(name, materialized_df.orderBy(*sort_cols))

    def read_report(self, name: str) -> DataFrame:
        """Read the current version of a report with its original schema."""
        version = self.report_folder(name).latest()
        schema = StructType.fromJson(version.notes["schema"])
        types = {field.name: field.dataType for field in schema}
        return read_csv(self.spark, version.path, types.get, multiline=True)

    def _write_csv(self, name: str, df: DataFrame) -> DataFrame:
        with self.report_folder(name).new_version(schema=df.schema.jsonValue()) as path:
            write_csv(df, path)
        return df


def stage_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Truncate lineage by staging ``df`` as Parquet in the shared directory.

    Intended for data that is read back in subsets. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{get_shared_dir(spark)}/stage-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    files.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
