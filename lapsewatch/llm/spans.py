"""Operations on document spans, represented as half-open ``[start, end)`` intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    expr,
    sort_array,
    struct,
)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each ``row_key``."""
    window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    running_gap_count = count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.select("row_key", "start", "end")
        .distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", running_gap_count)
        .groupBy("row_key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def collect_spans_per_row(spans: DataFrame) -> DataFrame:
    """Collect the merged spans of each ``row_key`` into a sorted array column, ``spans``."""
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return spans.groupBy("row_key").agg(sorted_spans.alias("spans"))


def total_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(spans, expr("0L"), lambda acc, span: acc + span.end - span.start)
