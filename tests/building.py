"""Builders for small test input tables. All data is synthetic."""

from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewatch.sources import schemas

ALL_TABLES = (
    *schemas.SOURCE_TABLES,
    schemas.MODEL_SCORES,
    schemas.TRANSACTION_FEED,
    schemas.EXPORT_LINES,
)

SNAPSHOT_DAY = date(2024, 7, 1)


def day(offset: int | None) -> date | None:
    """Return the date ``offset`` days from ``SNAPSHOT_DAY``."""
    return None if offset is None else SNAPSHOT_DAY + timedelta(days=offset)


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables, empty by default. Keys default to the row index, the rest to null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        records = [
            {table.key: index, **row}
            for index, row in enumerate(rows_by_table.get(table.name, []))
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def make_client(client_id: int, **overrides) -> dict:
    dates = {"registration_date": date(2020, 1, 1), "birth_date": date(1990, 1, 1)}
    return {"client_id": client_id, **dates, **overrides}


def make_transaction(
    client_id: int, offset: int, amount: str | None = "1.00", **overrides
) -> dict:
    return {
        "client_id": client_id,
        "transaction_date": day(offset),
        "amount": amount and Decimal(amount),
        "is_successful": 1,
        **overrides,
    }


def make_app_event(
    client_id: int, offset: int, event_type: str | None = "login"
) -> dict:
    return {"client_id": client_id, "event_date": day(offset), "event_type": event_type}


def make_product(
    client_id: int,
    open_offset: int | None,
    close_offset: int | None = None,
    **overrides,
) -> dict:
    dates = {"open_date": day(open_offset), "close_date": day(close_offset)}
    return {
        "client_id": client_id,
        "product_type": "loan",
        "status": "active",
        **dates,
        **overrides,
    }


def make_ticket(client_id: int, offset: int, **overrides) -> dict:
    return {"client_id": client_id, "ticket_date": day(offset), **overrides}


def make_export_file(
    file_name: str, target_table: str, lines: Iterable[str | None]
) -> list[dict]:
    """Build the rows of one export file; the first line is the header."""
    return [
        {
            "file_name": file_name,
            "target_table": target_table,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]
