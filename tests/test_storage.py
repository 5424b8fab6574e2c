"""Tests for persisting output tables, reports and the feature mart."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc
from lapsewatch.plans.inputs import get_mart_table
from lapsewatch.session import create_small_dataframe

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

# Values that exercise CSV quoting, escaping, whitespace and null handling.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    'q""q',
    "\\",
    "two\nlines",
    "NULL",
    "é",
]


def test_failed_write_preserves_previous_table_version(spark, outputs):
    outputs.write_table("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        outputs.write_table(
            "numbers", spark.range(9).filter("assert_true(id < 8) IS NULL")
        )
    assert outputs.read_table("numbers").count() == 3
    outputs.write_table("numbers", outputs.read_table("numbers").filter("id > 0"))
    assert outputs.read_table("numbers").count() == 2


def test_multi_table_write_is_atomic(spark, outputs):
    outputs.write_tables({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(9).filter("assert_true(id < 8) IS NULL")
    with pytest.raises(PySparkException):
        outputs.write_tables({"a": spark.range(2), "b": failing_df})
    assert [outputs.read_table(name).count() for name in "ab"] == [1, 1]
    outputs.write_tables({"b": spark.range(3)})
    assert [outputs.read_table(name).count() for name in "ab"] == [1, 3]


def test_reading_missing_table_raises_file_not_found(outputs):
    with pytest.raises(FileNotFoundError, match="nothing_here"):
        outputs.read_table("nothing_here")


def test_report_is_written_as_single_sorted_csv(spark, outputs):
    outputs.write_report("countdown", spark.range(0, 4, numPartitions=4), desc("id"))
    (file,) = Path(outputs.report_folder("countdown").latest().path).glob("*.csv")
    assert file.read_text().split() == ["id", "3", "2", "1", "0"]


def test_mart_supports_partition_and_full_overwrite(spark, outputs):
    table = get_mart_table(outputs)

    def make_snapshots_df(run_label, *days):
        return create_small_dataframe(
            spark, [(day, run_label) for day in days], "snapshot_date date, run string"
        )

    table.replace(
        make_snapshots_df("first", JANUARY, FEBRUARY, MARCH), [JANUARY, FEBRUARY, MARCH]
    )
    table.replace_snapshots(make_snapshots_df("second", MARCH), [FEBRUARY, MARCH])
    assert dict(table.read().collect()) == {JANUARY: "first", MARCH: "second"}
    assert list(table.finished()) == [JANUARY, FEBRUARY, MARCH]
    assert table.read([FEBRUARY]).count() == 0
    table.replace(make_snapshots_df("third", FEBRUARY), [FEBRUARY])
    assert dict(table.read().collect()) == {FEBRUARY: "third"}
