"""Input loaders shared by the jobs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.columns import KEY_COLUMNS, SNAPSHOT_COL, TARGET_COL, require_columns
from lapsewatch.evaluation.outcomes import with_outcomes
from lapsewatch.features.labels import HORIZON_DAYS, activity_days
from lapsewatch.features.mart import MART_COLUMNS, build_mart, with_features
from lapsewatch.functions.calendar import (
    FIRST_SNAPSHOT,
    LAST_SNAPSHOT,
    add_days,
    monthly_snapshots,
)
from lapsewatch.functions.splits import DEFAULT_SPLIT, TimeSplit
from lapsewatch.session import materialize
from lapsewatch.sources import schemas
from lapsewatch.sources.outputs import OutputStore, stage_as_parquet
from lapsewatch.sources.snapshot_table import SnapshotTable
from lapsewatch.sources.tables import BankTables


@dataclass(frozen=True)
class Mart:
    """The input feature table of a job, from ``first_snapshot`` to ``last_snapshot``.

    If ``mart_dir`` is set, the table is read from that output directory without scanning any
    events, and the range defaults to all stored snapshots. Otherwise it is computed from the
    source tables, and the range defaults to the standard snapshot calendar.
    """

    mart_dir: str | None = None
    first_snapshot: date | None = None
    last_snapshot: date | None = None

    def snapshots(self, spark: SparkSession) -> list[date]:
        """Return the snapshot dates in range, raising ``ValueError`` if there are none."""
        first = self.first_snapshot
        last = self.last_snapshot
        if self.mart_dir is None:
            dates = monthly_snapshots(first or FIRST_SNAPSHOT, last or LAST_SNAPSHOT)
        else:
            completed = self._stored(spark).finished()
            dates = [day for day in completed if (first or day) <= day <= (last or day)]
        if not dates:
            raise ValueError(f"There are no snapshots in {self}")
        return dates

    def rows(
        self, spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the key columns plus ``columns``, or all columns by default."""
        if self.mart_dir is None:
            selected_columns = MART_COLUMNS if columns is None else columns
            return build_mart(
                BankTables(spark, data_dir), self.snapshots(spark), selected_columns
            )
        df = self.stored_rows(spark)
        require_columns(df, columns or [], "the stored feature table")
        return df if columns is None else df.select(*KEY_COLUMNS, *columns)

    def for_many_scans(
        self, spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Like ``rows``, but stage a computed table as Parquet to avoid recomputing it per scan."""
        df = self.rows(spark, data_dir, columns)
        return stage_as_parquet(df) if self.mart_dir is None else df

    def beside_predictions(
        self, tables: BankTables, columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored scores with their labels, and the feature rows to join to them.

        Each source is read only once: when the table is computed, labels and features come from
        the same aggregates.
        """
        spark = tables.spark
        if self.mart_dir is not None:
            return load_labelled_predictions(tables), self.rows(
                spark, tables.folder, columns
            )
        scores = load_scores(tables)
        dates = list_scored_snapshots(tables)
        enriched = materialize(
            with_features(scores, tables, dates, [*columns, TARGET_COL])
        )
        features = enriched.filter(
            col("in_mart") & col(SNAPSHOT_COL).isin(self.snapshots(spark))
        )
        return enriched, features.select(*KEY_COLUMNS, *columns)

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        """Read the snapshots in range from ``mart_dir``."""
        return self._stored(spark).read(self.snapshots(spark))

    def training_period(self, spark: SparkSession, split: TimeSplit) -> "Mart":
        """Return a copy limited to the training period, so that later data is not read."""
        last = min(self.snapshots(spark)[-1], add_days(split.train_end, -1))
        return replace(self, last_snapshot=last)

    def _stored(self, spark: SparkSession) -> SnapshotTable:
        table = get_mart_table(OutputStore(spark, self.mart_dir))
        if not table.folder.exists():
            raise FileNotFoundError(
                f"There is no stored feature table in {self.mart_dir}"
            )
        return table


FROM_SOURCES = Mart()


def get_mart_table(outputs: OutputStore) -> SnapshotTable:
    """Return a handle to the feature table in an output directory."""
    return SnapshotTable(outputs.table_folder("feature_mart"))


def load_activity(tables: BankTables) -> DataFrame:
    """Load transaction, app and product activity as ``(client_id, day)`` rows."""
    sources = (schemas.TRANSACTIONS, schemas.APP_EVENTS, schemas.PRODUCTS)
    return activity_days(*map(tables.read, sources))


def load_scores(tables: BankTables) -> DataFrame:
    """Load the stored scores, deduplicated by key because rows may be redelivered."""
    return tables.read(schemas.MODEL_SCORES).dropDuplicates(KEY_COLUMNS)


def list_scored_snapshots(tables: BankTables) -> list[date]:
    """Return the sorted snapshot dates of the stored scores, which may follow any calendar.

    Falls back to the standard calendar if there are no scores, so the list is never empty.
    """
    dates = tables.read(schemas.MODEL_SCORES).select(SNAPSHOT_COL).distinct().collect()
    return sorted(day for (day,) in dates) or monthly_snapshots()


def load_labelled_predictions(
    tables: BankTables, split: TimeSplit = DEFAULT_SPLIT, since: date | None = None
) -> DataFrame:
    """Load the stored scores with their split and label, optionally from ``since`` onwards.

    Activity is read only for the date range spanned by the label windows of those scores.
    """
    snapshots = [
        day for day in list_scored_snapshots(tables) if day >= (since or day)
    ] or [since]
    first, last = snapshots[0], snapshots[-1]
    in_label_window = col("day").between(
        add_days(first, 1), add_days(last, HORIZON_DAYS)
    )
    scores = load_scores(tables).filter(col(SNAPSHOT_COL) >= first)
    return with_outcomes(scores, load_activity(tables).filter(in_label_window), split)
