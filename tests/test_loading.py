"""Test CSV ingestion. All lines are synthetic, and the invalid ones are intentional."""

from datetime import date
from decimal import Decimal

import pytest
from lapsewatch.sources.schemas import CLIENTS, MACRO_CALENDAR, SOURCE_TABLES
from lapsewatch.sources.tables import BankTables
from tests.building import make_export_file, write_tables

# Each case is (transaction CSV line, expected outcome, invalid column).
CSV_LINE_CASES = [
    ('1,7,2024-02-29,"a, ""b""",1.005,"",,1', "loaded", None),
    ("2,-7,2024-01-01, NULL ,-0.005,back\\slash,é,", "loaded", None),
    (f"3,7,2024-01-01,{'😀' * 50},0.004{'9' * 3000},,,", "loaded", None),
    ('"01",7,2024-01-01,,,,,', "duplicate_key", None),
    (None, "malformed", None),
    ("", "malformed", None),
    ("4,7,2024-01-01,,,,", "malformed", None),
    ("4,7,2024-01-01,,,,,,", "malformed", None),
    ('4,7,2024-01-01,"open,,,,', "malformed", None),
    ('4,7,2024-01-01,"a"b,,,,', "malformed", None),
    ('4,7,2024-01-01,a"b,,,,', "malformed", None),
    ("9223372036854775808,7,2024-01-01,,,,,", "bad_value", "transaction_id"),
    ("4,+7,2024-13-01,,,,,", "bad_value", "client_id"),
    ("4, 7,2024-01-01,,,,,", "bad_value", "client_id"),
    ('4,"",2024-01-01,,,,,', "bad_value", "client_id"),
    (",7,2023-02-29,,,,,", "bad_value", "transaction_date"),
    ("4,7,2024-1-1,,,,,", "bad_value", "transaction_date"),
    ('4,7,2024-01-01,"' + '""x' * 5000 + '",,,,', "bad_value", "transaction_type"),
    ("4,7,2024-01-01,,99999999999999.995,,,", "bad_value", "amount"),
    ("4,7,2024-01-01,,1e3,,,", "bad_value", "amount"),
    ("4,7,2024-01-01,,1.,,,", "bad_value", "amount"),
    ("4,7,2024-01-01,,,,,1.0", "bad_value", "is_successful"),
    ("4,7,2024-01-01,,,,,1\n", "bad_value", "is_successful"),
    ("4,7,2024-01-01,,,,,2147483648", "bad_value", "is_successful"),
    ("4,,,,,,,", "missing_required", "client_id"),
    ("4,7,2024-01-01,,,,,", "loaded", None),
]


def test_valid_csv_is_read_directly_with_columns_matched_by_header(spark, tmp_path):
    header = (
        "note,month,is_holiday_season,salary_payment_period,campaign_pressure_index"
    )
    (tmp_path / "macro_calendar.csv").write_text(
        f"{header}\nignored,2024-01-01,1,,1.25\n"
    )
    tables = BankTables(spark, str(tmp_path))
    (row,) = tables.read(MACRO_CALENDAR).collect()
    assert tuple(row) == (date(2024, 1, 1), 1, None, Decimal("1.25"))
    with pytest.raises(FileNotFoundError, match="no table bank_clients"):
        tables.read(CLIENTS)


@pytest.fixture(scope="module")
def prediction_delivery(tmp_path_factory):
    files = {
        "twice.csv": [
            "score_b,snapshot_date,client_id,score_b",
            "2.5e-1,2025-01-01,x,0.9",
            "NaN,2025-07-01,7,0.9",
            "0.1,never,7,0.9",
            "0.1,2025-01-01,7",
        ],
        "preferred.csv": [
            "client_id,snapshot_date,score_a,score_champion",
            '8,2024-01-01,0,"1"',
        ],
        "prior.csv": ["client_id,snapshot_date,score_dummy_prior", "9,2024-01-01,0.5"],
        "blank.csv": [None],
    }
    export_rows = [
        row
        for name, lines in files.items()
        for row in make_export_file(name, "model_scores", lines)
    ]
    return write_tables(
        tmp_path_factory.mktemp("predictions"), export_lines=export_rows
    )
