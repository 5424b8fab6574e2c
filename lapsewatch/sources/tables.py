"""Batch and streaming readers for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.columns import require_columns
from lapsewatch.sources import files
from lapsewatch.sources.csv_files import READ_OPTIONS, read_csv
from lapsewatch.sources.outputs import OutputStore
from lapsewatch.sources.schemas import TableSchema


@dataclass(frozen=True)
class BankTables:
    """A directory of input tables.

    A table resolves to the latest version that a load job committed to this directory. If there is
    none, it falls back to ``<name>.parquet`` or ``<name>.csv``, each a file or a directory of files.
    """

    spark: SparkSession
    folder: str
    replacements: Mapping[str, DataFrame] = field(default_factory=dict)

    def locate(self, table: TableSchema) -> str:
        """Return the path to a table's files, or raise ``FileNotFoundError`` if there are none."""
        versioned_folder = OutputStore(self.spark, self.folder).table_folder(table.name)
        if versioned_folder.exists():
            return versioned_folder.latest().path
        for suffix in ("parquet", "csv"):
            if files.exists(self.spark, path := f"{self.folder}/{table.name}.{suffix}"):
                return path
        raise FileNotFoundError(f"There is no table {table.name} in {self.folder}")

    def read(self, table: TableSchema) -> DataFrame:
        """Read a table with its declared schema."""
        if table.name in self.replacements:
            return self.replacements[table.name]
        path = self.locate(table)
        if path.endswith(".csv"):
            return self._read_csv(table, path).select(*table.columns)
        return self.spark.read.schema(table.schema).parquet(path)

    def stream(
        self, table: TableSchema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        path = self.locate(table)
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams treat a plain path as a directory; a glob can also match a single file.
        parent, _, name = path.rpartition("/")
        glob_pattern = f"{parent}/{{{name}}}"
        if path.endswith(".csv"):
            file_schema = self._read_csv(table, path).schema
            return (
                reader.options(**READ_OPTIONS)
                .csv(glob_pattern, file_schema)
                .select(*table.columns)
            )
        return reader.schema(table.schema).parquet(glob_pattern)

    def with_table(self, table: TableSchema, df: DataFrame) -> "BankTables":
        """Return a copy in which ``df`` overrides the given table for batch reads."""
        return replace(self, replacements={**self.replacements, table.name: df})

    def _read_csv(self, table: TableSchema, path: str) -> DataFrame:
        df = read_csv(self.spark, path, table.columns.get)
        require_columns(df, table.columns, path)
        return df
