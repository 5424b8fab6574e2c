"""Windowed aggregates per client and snapshot, without a range join."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lapsewatch.columns import CLIENT_COL, KEY_COLUMNS, SNAPSHOT_COL
from lapsewatch.operators.measures import Measure
from lapsewatch.operators.periods import Periods


def attach_measures(
    df: DataFrame,
    snapshots: Sequence[date],
    measure_groups: Iterable[tuple[DataFrame, Mapping[str, Measure]]],
    num_partitions: int | None = None,
) -> DataFrame:
    """Join the measures of each event group onto ``df``, which is keyed by client and snapshot.

    Events must have ``client_id`` and ``day`` columns. They are pre-aggregated per client and
    period with map-side combining, so even a heavily skewed client is reduced to a row count bounded
    by the calendar and the distinct values being counted. Only those rows are repartitioned by
    client. After that shuffle they are exploded per snapshot, merged and joined within each
    partition, so neither the exploded rows nor the final measures are shuffled. This last stage
    uses ``num_partitions`` partitions, or lets Spark choose based on the shuffle size.

    A single snapshot needs no fan-out. Its events are aggregated directly by client, also with
    map-side combining, and Spark chooses the partition count.
    """
    # Using the snapshot as a join key would reshuffle both sides. As a non-equi condition it is
    # only evaluated within a client's rows, and the measures have at most one row per snapshot.
    join_condition = F.expr(
        f"{CLIENT_COL} = measured_client AND datediff({SNAPSHOT_COL}, measured_at) = 0"
    )
    joined_df, coalesced_cols = df, {}
    for index, (events_df, measures) in enumerate(measure_groups):
        struct_col = f"group_{index}"
        keys = ("measured_client", "measured_at")
        measures_df = _aggregate_at_snapshots(
            events_df, snapshots, measures, num_partitions
        ).toDF(*keys, struct_col)
        # Force a sort-merge join: size estimates ignore the per-snapshot fan-out, so a small source
        # file could otherwise trigger a broadcast.
        joined_df = joined_df.join(
            measures_df.hint("merge"), join_condition, "left"
        ).drop(*keys)
        defaults = ", ".join(
            f"{measure.when_empty} AS {name}" for name, measure in measures.items()
        )
        coalesced_cols[struct_col] = F.expr(
            f"coalesce({struct_col}, struct({defaults}))"
        )
    return joined_df.withColumns(coalesced_cols).selectExpr(
        *df.columns, *(f"{name}.*" for name in coalesced_cols)
    )


def repartition_by_client(df: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition by client to match ``attach_measures`` with the same ``num_partitions``."""
    return (
        df.repartition(num_partitions, CLIENT_COL)
        if num_partitions
        else df.repartition(CLIENT_COL)
    )


def _aggregate_at_snapshots(
    events_df: DataFrame,
    snapshots: Sequence[date],
    measures: Mapping[str, Measure],
    num_partitions: int | None,
) -> DataFrame:
    """Return a struct of measures for each client and snapshot with an event in any window.

    Downstream joins copy a struct in one operation instead of column by column.
    """
    parts = list(
        dict.fromkeys(part for measure in measures.values() for part in measure.parts)
    )
    periods = Periods(snapshots, (part.span for part in parts))
    distinct_measures = {
        name: measure for name, measure in measures.items() if measure.per
    }
    distinct_exprs = {measure.per for measure in distinct_measures.values()}
    if len(distinct_exprs) > 1:
        raise ValueError("Distinct values can be counted for one column only")

    # The distinct-count expression stays in the grouping key until the final aggregation.
    distinct_key = {"counted_value": F.expr(expr) for expr in distinct_exprs}

    in_range_df = events_df.filter(periods.covers("day"))
    df = in_range_df.withColumns({"period": periods.number_of("day"), **distinct_key})
    if len(snapshots) == 1:
        keys, agg_inputs = [CLIENT_COL], {part.call: part.value for part in parts}
    else:
        # Partial aggregates that differ only in their window share one aggregate per period.
        agg_exprs = dict.fromkeys(part.call for part in parts)
        keys, agg_inputs = KEY_COLUMNS, {
            expr: f"in_period_{index}" for index, expr in enumerate(agg_exprs)
        }
        period_aggs = {name: expr for expr, name in agg_inputs.items()}
        df = repartition_by_client(
            _aggregate(df, [CLIENT_COL, "period", *distinct_key], period_aggs),
            num_partitions,
        )

    window_cols = {part: f"in_window_{index}" for index, part in enumerate(parts)}
    window_df = _aggregate(
        df.select("*", periods.snapshots_of("period")),
        [*keys, *distinct_key],
        {
            name: f"{part.function}({agg_inputs[part.call]}) {periods.only_within(part.span)}"
            for part, name in window_cols.items()
        },
    )
    if distinct_measures:
        merge_aggs = {
            name: f"{part.function}({name})" for part, name in window_cols.items()
        }
        distinct_counts = {
            name: f"count(counted_value) FILTER (WHERE {window_cols[measure.parts[-1]]} > 0)"
            for name, measure in distinct_measures.items()
        }
        window_df = _aggregate(window_df, keys, merge_aggs | distinct_counts)
    if SNAPSHOT_COL not in keys:
        window_df = window_df.withColumn(SNAPSHOT_COL, lit(snapshots[0]))
    measure_exprs = []
    for name, measure in measures.items():
        formula = measure.formula.format(
            *map(window_cols.get, measure.parts), values=name
        )
        measure_exprs.append(f"coalesce({formula}, {measure.when_empty}) AS {name}")
    return window_df.selectExpr(
        *KEY_COLUMNS, f"struct({', '.join(measure_exprs)}) AS measured"
    )


def _aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate by ``keys``, sending the expressions to the JVM as one struct that Catalyst unpacks."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in agg_exprs.items())
    aggregated_df = df.groupBy(*keys).agg(F.expr(f"struct({fields}) AS results"))
    return aggregated_df.selectExpr(*keys, "results.*")
