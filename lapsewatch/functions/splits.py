"""Time-based split of snapshots into training, validation and test periods."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lapsewatch.columns import SNAPSHOT_COL, require_columns

TRAIN, VALID, TEST = SPLITS = ("train", "valid", "test")


@dataclass(frozen=True)
class TimeSplit:
    """Training ends before ``train_end``, validation before ``valid_end``; the rest is test."""

    train_end: date = date(2025, 1, 1)
    valid_end: date = date(2025, 7, 1)

    def of(self, snapshot: date) -> str:
        """Return the name of the split containing ``snapshot``."""
        if snapshot < self.train_end:
            return TRAIN
        return VALID if snapshot < self.valid_end else TEST

    def is_train(self) -> Column:
        """Return a predicate for training rows that supports partition pruning."""
        return col(SNAPSHOT_COL) < self.train_end

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column, dropping rows with a null or unparseable snapshot date."""
        require_columns(df, [SNAPSHOT_COL], "the rows to split")
        snapshot_date = col(SNAPSHOT_COL).try_cast("date")
        split = when(snapshot_date < self.train_end, TRAIN).when(
            snapshot_date < self.valid_end, VALID
        )
        filtered_df = df.filter(snapshot_date.isNotNull())
        return filtered_df.withColumns(
            {SNAPSHOT_COL: snapshot_date, "split": split.otherwise(TEST)}
        )

    def require_all(self, split_names: Iterable[str]) -> None:
        """Raise ``ValueError`` unless ``split_names`` contains all three splits."""
        present_splits = set(split_names)
        missing_splits = [name for name in SPLITS if name not in present_splits]
        if missing_splits:
            raise ValueError(
                f"No rows in split {', '.join(missing_splits)} with the borders "
                f"train_end={self.train_end} and valid_end={self.valid_end}"
            )


DEFAULT_SPLIT = TimeSplit()
