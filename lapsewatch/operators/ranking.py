"""Row numbers and running totals over groups too large for one task.

A window partitioned by group would send each group to a single task. Instead, rows are
range-partitioned on the full sort key, including tie-breakers, so even a constant score causes no
skew. Each partition is numbered or summed independently, then adjusted using an offset table with
one row per partition and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from lapsewatch.operators.joins import broadcast_if_small
from lapsewatch.session import materialize

# Running totals are computed in blocks of this many consecutive rows. Must be a power of two so
# that no block spans two partitions.
BLOCK_ROWS = 2**14


def with_row_numbers(
    rows: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    The group columns must not be null, and ``order_by`` should have no ties.
    """
    sorted_df = _range_partition_and_sort(rows, [*groups, *order_by])
    sizes_df = sorted_df.groupBy("range_id", *groups).agg(
        count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    group_window = Window.partitionBy(*groups)
    preceding_count = F.sum("size").over(group_window.orderBy("range_id")) - col("size")
    offsets_df = sizes_df.select(
        "range_id",
        *groups,
        (preceding_count - col("first_serial") + 1).alias("shift"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    position = (col("serial") + col("shift")).alias("position")
    joined_df = sorted_df.join(
        broadcast_if_small(materialize(offsets_df)), ["range_id", *groups]
    )
    return joined_df.select(*rows.columns, position, "group_size")


def with_running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total ``<value>_so_far`` and ``<value>_total`` within each group.

    The group and value columns must not be null, and ``order_by`` should have no ties.
    """
    sorted_df = _range_partition_and_sort(rows, [*groups, *order_by])
    blocks_df = sorted_df.withColumn("block", expr(f"serial div {BLOCK_ROWS}"))
    block_keys = ["block", *groups]
    group_window = Window.partitionBy(*groups)
    block_window = Window.partitionBy(*block_keys).orderBy("serial")

    offsets_df = blocks_df.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    output_cols = []
    for name in values:
        block_offset = F.sum(name).over(group_window.orderBy("block")) - col(name)
        total = F.sum(name).over(group_window)
        offsets_df = offsets_df.withColumns(
            {f"{name}_before": block_offset, f"{name}_total": total}
        )
        running_total = col(f"{name}_before") + F.sum(name).over(block_window)
        output_cols += [running_total.alias(f"{name}_so_far"), f"{name}_total"]
    return blocks_df.join(offsets_df.drop(*values), block_keys).select(
        *rows.columns, *output_cols
    )


def equal_frequency_bin(num_bins: int) -> Column:
    """Return a numbered row's bin, 1 to ``num_bins``, using quantiles of ``position`` as edges.

    This differs from ``ntile``: twelve rows in five bins give 3, 2, 2, 2, 3, not 3, 3, 2, 2, 2.
    """
    divisor = "greatest(group_size - 1, 1)"
    return expr(
        f"int(greatest(({num_bins} * (position - 1) + {divisor} - 1) div {divisor}, 1))"
    )


def top_n_per_group(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, with their row number in ``rank_col``.

    Spark also applies the limit map-side, so large groups are truncated before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def _range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and add ``range_id`` and ``serial``, an increasing ID that is consecutive per partition.

    The result is materialized because range boundaries are sampled and could change on recompute.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "range_id": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))
