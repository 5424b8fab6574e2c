"""Tests for writing tables partitioned by snapshot date."""

import pyarrow.parquet as pq

from lapsewatch.sources.snapshot_table import write_by_snapshot


def test_write_partitions_by_snapshot_without_shuffle(spark, tmp_path):
    df = spark.range(90).selectExpr(
        "id AS client_id", "add_months(DATE '2024-01-01', int(id % 3)) AS snapshot_date"
    )
    sc = spark.sparkContext
    path = str(tmp_path / "table")
    sc.setLocalProperty("spark.jobGroup.id", path)
    try:
        write_by_snapshot(df, path)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert sorted(spark.read.parquet(path).collect()) == sorted(df.collect())
    assert len(list((tmp_path / "table").glob("snapshot_date=*"))) == 3
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(path))
    assert [len(job.stageIds) for job in jobs] == [1]


def test_snapshots_are_compressed_with_zstd(spark, tmp_path):
    df = spark.range(9, numPartitions=1).selectExpr(
        "id", "DATE '2024-01-01' AS snapshot_date"
    )
    write_by_snapshot(df, str(tmp_path / "table"))
    (file,) = (tmp_path / "table").glob("*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
