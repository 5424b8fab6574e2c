"""Explicit schemas for the input tables. Schemas are never inferred from data."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
DATE = DateType()
TEXT = StringType()
AMOUNT = DecimalType(16, 2)
SMALL_AMOUNT = DecimalType(14, 2)
SCORE = DoubleType()

DEFAULT_MAX_TEXT_LENGTH = 50


@dataclass(frozen=True)
class TableSchema:
    """A table's column types in storage order, and the constraints enforced on load."""

    name: str
    columns: dict[str, DataType]
    required: tuple[str, ...]
    key: str | None = None
    text_limits: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    def text_limit(self, column: str) -> int:
        return self.text_limits.get(column, DEFAULT_MAX_TEXT_LENGTH)


CLIENTS = TableSchema(
    "bank_clients",
    {
        "client_id": ID,
        "registration_date": DATE,
        "birth_date": DATE,
        "gender": TEXT,
        "region": TEXT,
        "city_type": TEXT,
        "income_group": TEXT,
        "employment_type": TEXT,
        "customer_segment": TEXT,
        "salary_project_flag": INT,
        "digital_adoption_level": TEXT,
        "estimated_monthly_income": SMALL_AMOUNT,
    },
    required=("client_id", "registration_date", "birth_date"),
    key="client_id",
    text_limits={"gender": 1},
)

PRODUCTS = TableSchema(
    "bank_products",
    {
        "product_id": ID,
        "client_id": ID,
        "product_type": TEXT,
        "open_date": DATE,
        "close_date": DATE,
        "status": TEXT,
        "monthly_fee": SMALL_AMOUNT,
    },
    required=("product_id", "client_id"),
    key="product_id",
)

TRANSACTIONS = TableSchema(
    "bank_transactions",
    {
        "transaction_id": ID,
        "client_id": ID,
        "transaction_date": DATE,
        "transaction_type": TEXT,
        "amount": AMOUNT,
        "channel": TEXT,
        "merchant_category": TEXT,
        "is_successful": INT,
    },
    required=("transaction_id", "client_id", "transaction_date"),
    key="transaction_id",
)

APP_EVENTS = TableSchema(
    "app_events",
    {
        "event_id": ID,
        "client_id": ID,
        "event_date": DATE,
        "event_type": TEXT,
        "device_type": TEXT,
        "session_id": ID,
    },
    required=("event_id", "client_id", "event_date"),
    key="event_id",
)

TICKETS = TableSchema(
    "support_tickets",
    {
        "ticket_id": ID,
        "client_id": ID,
        "ticket_date": DATE,
        "ticket_type": TEXT,
        "status": TEXT,
        "priority": TEXT,
        "satisfaction_score": INT,
    },
    required=("ticket_id", "client_id", "ticket_date"),
    key="ticket_id",
)

CONTACTS = TableSchema(
    "marketing_contacts",
    {
        "contact_id": ID,
        "client_id": ID,
        "contact_date": DATE,
        "campaign_type": TEXT,
        "channel": TEXT,
        "offer_type": TEXT,
        "opened_flag": INT,
        "clicked_flag": INT,
    },
    required=("contact_id", "client_id", "contact_date"),
    key="contact_id",
)

MONTHLY_VALUE = TableSchema(
    "customer_value_monthly",
    {
        "client_id": ID,
        "month": DATE,
        "estimated_revenue": AMOUNT,
        "estimated_cost": AMOUNT,
        "net_value": AMOUNT,
        "balance_avg": AMOUNT,
    },
    required=("client_id", "month"),
)

MACRO_CALENDAR = TableSchema(
    "macro_calendar",
    {
        "month": DATE,
        "is_holiday_season": INT,
        "salary_payment_period": INT,
        "campaign_pressure_index": DecimalType(10, 4),
    },
    required=("month",),
    key="month",
)

# Tables exported by the bank's source systems; all other tables are derived from them.
SOURCE_TABLES = (
    CLIENTS,
    PRODUCTS,
    TRANSACTIONS,
    APP_EVENTS,
    TICKETS,
    CONTACTS,
    MONTHLY_VALUE,
    MACRO_CALENDAR,
)

MODEL_SCORES = TableSchema(
    "model_scores",
    {
        "client_id": ID,
        "snapshot_date": DATE,
        "score_dummy_prior": SCORE,
        "score_champion": SCORE,
        "score_challenger": SCORE,
    },
    required=("client_id", "snapshot_date"),
)

TRANSACTION_FEED = TableSchema(
    "transaction_feed",
    {"change_id": ID, **TRANSACTIONS.columns, "changed_at": TimestampNTZType()},
    required=("change_id", *TRANSACTIONS.required, "changed_at"),
)

EXPORT_LINES = TableSchema(
    "export_lines",
    {
        "line_id": ID,
        "file_name": TEXT,
        "target_table": TEXT,
        "line_no": INT,
        "line_text": TEXT,
    },
    required=("line_id", "file_name", "target_table", "line_no"),
    key="line_id",
)
