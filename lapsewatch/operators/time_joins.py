"""Per-client temporal joins for arbitrary dates that follow no fixed calendar.

Events must have ``client_id`` and ``day`` columns. They are always aggregated before the join, so
the row count per client is bounded by the calendar regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, floor, last, struct, unix_date

from lapsewatch.columns import CLIENT_COL, KEY_COLUMNS, SNAPSHOT_COL
from lapsewatch.operators.joins import build_key_prefilter, lookup_join
from lapsewatch.session import materialize


def with_inactivity_flag(
    df: DataFrame, events_df: DataFrame, days: int, output_col: str
) -> DataFrame:
    """Add ``output_col``: 1 if the client has no event in ``days`` days after the snapshot, else 0.

    Dates are grouped into buckets as long as the window, so a window covers the end of one bucket
    and the start of the next. Only the last event of the former and the first event of the latter
    matter, which requires a single equi-join with at most one match.
    """
    buckets_df = (
        events_df.groupBy(CLIENT_COL, _time_bucket(col("day"), days).alias("own_block"))
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .selectExpr("*", "explode(array(own_block, own_block - 1)) AS block")
        .groupBy(CLIENT_COL, "block")
        .agg(
            expr("max(last_day) FILTER (WHERE block = own_block) AS last_in_block"),
            expr("min(first_day) FILTER (WHERE block < own_block) AS first_in_next"),
        )
    )
    is_active = f"last_in_block > {SNAPSHOT_COL} OR first_in_next <= date_add({SNAPSHOT_COL}, {days})"
    return (
        df.withColumn("block", _time_bucket(date_add(SNAPSHOT_COL, 1), days))
        .join(buckets_df, [CLIENT_COL, "block"], "left")
        .selectExpr(*df.columns, f"IF({is_active}, 0, 1) AS {output_col}")
    )


def as_of_join(
    df: DataFrame, date_col: str, row_id_col: str, history_df: DataFrame
) -> DataFrame:
    """Join each row to the client's latest ``history_df`` snapshot on or before ``date_col``.

    ``history_df`` must be unique by client and snapshot. Its columns are null for unmatched rows.
    """
    payload_cols = [
        SNAPSHOT_COL,
        *(name for name in history_df.columns if name not in KEY_COLUMNS),
    ]
    keys_df = materialize(df.select(CLIENT_COL, date_col).distinct())
    filtered_df = build_key_prefilter(keys_df.select(CLIENT_COL))(history_df)
    payload_df = filtered_df.select(
        CLIENT_COL,
        col(SNAPSHOT_COL).alias(date_col),
        struct(*payload_cols).alias("known"),
    )
    timeline_df = payload_df.unionByName(keys_df, allowMissingColumns=True)
    latest_payload = last("known", ignorenulls=True).over(
        Window.partitionBy(CLIENT_COL).orderBy(date_col)
    )
    forward_filled_df = timeline_df.withColumn("latest", latest_payload).filter(
        "known IS NULL"
    )
    lookup_df = forward_filled_df.select(CLIENT_COL, date_col, "latest.*")
    return lookup_join(
        df, lookup_df, [CLIENT_COL, date_col], spread_by=row_id_col, how="left"
    )


def _time_bucket(date_col: Column, width_days: int) -> Column:
    return floor(unix_date(date_col) / width_days)
