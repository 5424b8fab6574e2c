"""Build the feature table from its feature groups."""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsewatch.columns import KEY_COLUMNS
from lapsewatch.features import (
    app,
    labels,
    marketing,
    products,
    segments,
    spine,
    support,
    transactions,
    trends,
    value,
)
from lapsewatch.functions.calendar import FIRST_SNAPSHOT
from lapsewatch.operators.measures import Measure
from lapsewatch.operators.point_in_time import attach_measures, repartition_by_client
from lapsewatch.sources import schemas
from lapsewatch.sources.tables import BankTables


@dataclass(frozen=True)
class EventSource:
    """A source table, the transform that converts it to dated events, and the measures on them."""

    table: schemas.TableSchema
    events: Callable[[DataFrame], DataFrame]
    measures: Mapping[str, Measure]


EVENT_SOURCES = (
    EventSource(
        schemas.PRODUCTS, products.events, products.MEASURES | labels.PRODUCT_MEASURES
    ),
    EventSource(
        schemas.TRANSACTIONS,
        transactions.events,
        transactions.MEASURES
        | trends.TRANSACTION_MEASURES
        | labels.TRANSACTION_MEASURES,
    ),
    EventSource(
        schemas.APP_EVENTS,
        app.events,
        app.MEASURES | trends.APP_MEASURES | labels.APP_MEASURES,
    ),
    EventSource(schemas.TICKETS, support.events, support.MEASURES),
    EventSource(schemas.CONTACTS, marketing.events, marketing.MEASURES),
    EventSource(schemas.MONTHLY_VALUE, value.events, value.MEASURES),
)

# SQL expressions for columns derived from measures and client attributes in the same row.
DERIVED = trends.DERIVED | value.DERIVED | labels.DERIVED | segments.DERIVED

# Non-key columns in schema order. They follow the two key columns.
MART_COLUMNS = (
    *spine.COLUMNS,
    *products.MEASURES,
    *transactions.MEASURES,
    *trends.TRANSACTION_COLUMNS,
    *app.MEASURES,
    *trends.APP_COLUMNS,
    *support.MEASURES,
    *marketing.MEASURES,
    *value.COLUMNS,
    *labels.COLUMNS,
    *segments.DERIVED,
)
FEATURE_COLUMNS = tuple(name for name in MART_COLUMNS if name not in labels.COLUMNS)

# Only active clients can churn, so at least one of these counts must be positive.
ELIGIBILITY_COLUMNS = ("txn_count_90d", "app_login_count_90d", "active_products_count")
ELIGIBILITY_CONDITION = f"greatest({', '.join(ELIGIBILITY_COLUMNS)}) > 0"

# Spark sizes tasks by their shuffle input, which is far smaller than the output here. This limit
# keeps a task's output rows, and the sorts that produce them, within its memory.
MAX_ROWS_PER_TASK = 200_000


def build_client_features(
    tables: BankTables, snapshots: Sequence[date], columns: Sequence[str] = MART_COLUMNS
) -> DataFrame:
    """Return the keys and ``columns`` for each client at each snapshot after their registration."""
    clients_df = tables.read(schemas.CLIENTS)
    num_partitions = _estimate_num_partitions(clients_df, snapshots)
    if not set(columns) <= set(spine.COLUMNS):
        # Repartition first so client attributes are shuffled once rather than once per snapshot.
        clients_df = repartition_by_client(clients_df, num_partitions)
    spine_df = spine.build_client_spine(clients_df, snapshots)
    return _compute_features(
        spine_df, KEY_COLUMNS, tables, snapshots, columns, num_partitions
    )


def with_features(
    df: DataFrame, tables: BankTables, snapshots: Sequence[date], columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` to every row, with an ``in_mart`` flag for registered, eligible clients."""
    registered_df = spine.build_client_spine(tables.read(schemas.CLIENTS), snapshots)
    spine_df = df.join(
        registered_df.selectExpr("*", "true AS is_known").hint("merge"),
        KEY_COLUMNS,
        "left",
    )
    required_cols = list(dict.fromkeys([*columns, *ELIGIBILITY_COLUMNS]))
    features_df = _compute_features(
        spine_df, [*df.columns, "is_known"], tables, snapshots, required_cols
    )
    in_mart_expr = f"is_known IS NOT NULL AND {ELIGIBILITY_CONDITION} AS in_mart"
    return features_df.selectExpr(*df.columns, *columns, in_mart_expr)


def build_mart(
    tables: BankTables, snapshots: Sequence[date], columns: Sequence[str] = MART_COLUMNS
) -> DataFrame:
    """Build the feature table: ``build_client_features`` filtered to eligible clients."""
    required_cols = list(dict.fromkeys([*columns, *ELIGIBILITY_COLUMNS]))
    eligible_df = build_client_features(tables, snapshots, required_cols).filter(
        ELIGIBILITY_CONDITION
    )
    return eligible_df.selectExpr(*KEY_COLUMNS, *columns)


def infer_mart_schema(spark: SparkSession) -> StructType:
    """Infer the mart schema from the feature definitions without reading any data."""
    empty_dfs = {
        table.name: spark.createDataFrame([], table.schema)
        for table in schemas.SOURCE_TABLES
    }
    return build_mart(BankTables(spark, "", empty_dfs), [FIRST_SNAPSHOT]).schema


def get_affected_snapshots(
    table: schemas.TableSchema, days: Sequence[date], snapshots: Iterable[date]
) -> list[date]:
    """Return the snapshots whose feature or label windows on ``table`` contain any of ``days``."""
    (source,) = (source for source in EVENT_SOURCES if source.table is table)
    spans = {
        part.span for measure in source.measures.values() for part in measure.parts
    }

    def is_affected(snapshot: date) -> bool:
        windows = (span.at(snapshot) for span in spans)
        return any(start <= day < end for start, end in windows for day in days)

    return [snapshot for snapshot in snapshots if is_affected(snapshot)]


def _estimate_num_partitions(
    clients_df: DataFrame, snapshots: Sequence[date]
) -> int | None:
    """Return the number of partitions needed, or ``None`` if Spark's default is sufficient."""
    if len(snapshots) < 2:
        return None
    num_partitions = math.ceil(clients_df.count() * len(snapshots) / MAX_ROWS_PER_TASK)
    return (
        num_partitions
        if num_partitions > clients_df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def _compute_features(
    spine_df: DataFrame,
    passthrough_cols: Sequence[str],
    tables: BankTables,
    snapshots: Sequence[date],
    columns: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute ``columns`` using only the tables, date ranges and aggregates they depend on."""
    unknown_cols = sorted(set(columns) - set(MART_COLUMNS))
    if unknown_cols:
        raise ValueError(f"Not columns of the feature table: {', '.join(unknown_cols)}")

    dependencies = _resolve_dependencies(columns)
    measure_groups = []
    for source in EVENT_SOURCES:
        measures = {
            name: measure
            for name, measure in source.measures.items()
            if name in dependencies
        }
        if measures:
            measure_groups.append((source.events(tables.read(source.table)), measures))
    output_exprs = (
        f"{DERIVED[name]} AS {name}" if name in DERIVED else name for name in columns
    )
    return attach_measures(
        spine_df, snapshots, measure_groups, num_partitions
    ).selectExpr(*passthrough_cols, *output_exprs)


def _resolve_dependencies(columns: Iterable[str]) -> set[str]:
    """Return the column names, replacing each derived column with the tokens in its SQL expression."""
    return {
        token
        for name in columns
        for token in re.findall(r"\w+", DERIVED.get(name, name))
    }
