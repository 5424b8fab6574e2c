"""Audit source tables for data issues that distort features without violating any constraint."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    trunc,
    when,
)

from lapsewatch.columns import CLIENT_COL
from lapsewatch.operators.joins import build_key_prefilter
from lapsewatch.session import materialize, create_small_dataframe
from lapsewatch.sources import schemas
from lapsewatch.sources.tables import BankTables

# The mart's source tables, each paired with its event date column or expression.
DATED_TABLES = (
    (schemas.PRODUCTS, "open_date"),
    (schemas.TRANSACTIONS, "transaction_date"),
    (schemas.APP_EVENTS, "event_date"),
    (schemas.TICKETS, "ticket_date"),
    (schemas.CONTACTS, "contact_date"),
    # A monthly row counts as pre-registration only if the month ends before the registration date.
    (schemas.MONTHLY_VALUE, "last_day(month)"),
)


def audit_tables(tables: BankTables) -> DataFrame:
    """Count unknown clients, pre-registration rows and duplicate rows in each source table."""
    clients_df = tables.read(schemas.CLIENTS).select(CLIENT_COL, "registration_date")
    summaries_df = reduce(
        DataFrame.union,
        (_aggregate_per_client(tables, *dated_table) for dated_table in DATED_TABLES),
    )
    per_client_df = materialize(summaries_df.join(clients_df, CLIENT_COL, "left"))
    per_table_df = per_client_df.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        expr(
            "sum(rows) FILTER (WHERE registration_date IS NULL) AS unknown_client_rows"
        ),
        expr("count_if(registration_date IS NULL) AS unknown_clients"),
        F.sum("repeats").alias("repeated_rows"),
        count("registration_date").alias("known_clients"),
    )
    table_names = [(table.name,) for table, _ in DATED_TABLES]
    count_cols = [
        "row_count",
        "unknown_client_rows",
        "unknown_clients",
        "early_rows",
        "repeated_rows",
    ]
    clients_without_rows = (clients_df.count() - col("known_clients")).alias(
        "clients_without_rows"
    )
    return (
        create_small_dataframe(tables.spark, table_names, "table_name string")
        .join(per_table_df, "table_name", "left")
        .join(_count_pre_registration_rows(tables, per_client_df), "table_name", "left")
        .fillna(0)
        .select("table_name", *count_cols, clients_without_rows)
    )


def find_duplicate_months(monthly_values_df: DataFrame) -> DataFrame:
    """Find client-months with multiple rows and classify them as duplicates or restatements."""
    metrics = struct("estimated_revenue", "estimated_cost", "net_value", "balance_avg")
    version_count = count_distinct(metrics)
    return (
        monthly_values_df.groupBy(
            CLIENT_COL, trunc("month", "month").alias("month_start")
        )
        .agg(
            count("*").alias("row_count"),
            version_count.alias("versions"),
            when(version_count == 1, "repeated").otherwise("restated").alias("finding"),
            F.sum("net_value").alias("net_value_total"),
            F.min("net_value").alias("net_value_min"),
            F.max("net_value").alias("net_value_max"),
        )
        .filter("row_count > 1")
    )


def _aggregate_per_client(
    tables: BankTables, table: schemas.TableSchema, date_expr: str
) -> DataFrame:
    non_key_cols = [name for name in table.columns if name != table.key]
    row_counts_df = tables.read(table).groupBy(*non_key_cols).count()
    return row_counts_df.groupBy(CLIENT_COL).agg(
        lit(table.name).alias("table_name"),
        F.sum("count").alias("rows"),
        F.sum(col("count") - 1).alias("repeats"),
        expr(f"min({date_expr}) AS first_day"),
    )


def _count_pre_registration_rows(
    tables: BankTables, per_client_df: DataFrame
) -> DataFrame:
    """Count pre-registration rows per table, joining only the clients known to have any."""
    pre_registration_df = per_client_df.filter("first_day < registration_date")
    affected_clients_df = materialize(
        pre_registration_df.select(CLIENT_COL, "registration_date").distinct()
    )
    event_dfs = (
        tables.read(table).selectExpr(
            f"'{table.name}' AS table_name", CLIENT_COL, f"{date_expr} AS day"
        )
        for table, date_expr in DATED_TABLES
    )
    events_df = build_key_prefilter(affected_clients_df.select(CLIENT_COL))(
        reduce(DataFrame.union, event_dfs)
    )
    daily_counts_df = events_df.groupBy(*events_df.columns).count()
    early_counts_df = daily_counts_df.join(affected_clients_df, CLIENT_COL).filter(
        "day < registration_date"
    )
    return early_counts_df.groupBy("table_name").agg(F.sum("count").alias("early_rows"))
