"""Declared schemas of the staging tables and of the typed warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def text_columns(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return columns(**dict.fromkeys(names, TEXT))


EXPORT_LINES = columns(
    file_name=TEXT, line_no=LONG, feed=TEXT, received_at=TIMESTAMP, line_text=TEXT
)
PARSED_LINES = StructType(
    [*EXPORT_LINES, *columns(status=TEXT, fields=ArrayType(TEXT), destination=TEXT)]
)

STAGING_ORDERS = text_columns(
    "transaction_id", "customer_id", "order_timestamp", "channel", "revenue", "product"
)
STAGING_SPEND = text_columns(
    "spend_date", "channel", "campaign_name", "raw_spend", "net_spend"
)
STAGING_ALERTS = text_columns(
    "alert_date",
    "channel",
    "metric",
    "old_alert",
    "current_period_value",
    "comparison_period_value",
)

# Each export feed lands in the table `staging_<feed>`, with fields mapped to columns by position.
FEEDS = {"orders": STAGING_ORDERS, "spend": STAGING_SPEND, "alerts": STAGING_ALERTS}

# Maximum length of each staging column, in characters. Typed tables use the same limits.
MAX_COLUMN_LENGTHS = {
    "transaction_id": 20,
    "customer_id": 20,
    "order_timestamp": 30,
    "channel": 30,
    "revenue": 20,
    "product": 100,
    "spend_date": 20,
    "campaign_name": 100,
    "raw_spend": 20,
    "net_spend": 20,
    "alert_date": 20,
    "metric": 30,
    "old_alert": 10,
    "current_period_value": 20,
    "comparison_period_value": 20,
}

CHANNELS = columns(channel_id=LONG, channel_name=TEXT)
ORDERS = columns(
    transaction_id=TEXT,
    customer_id=TEXT,
    order_timestamp=TIMESTAMP,
    channel_id=LONG,
    revenue=MONEY,
    product=TEXT,
)
SPEND = columns(
    spend_id=LONG,
    spend_date=DATE,
    channel_id=LONG,
    campaign_name=TEXT,
    raw_spend=MONEY,
    net_spend=MONEY,
)
ALERTS = columns(
    alert_id=LONG,
    alert_date=DATE,
    channel_id=LONG,
    metric=TEXT,
    old_alert=ByteType(),
    current_period_value=MONEY,
    comparison_period_value=MONEY,
)
# The merge action that produced a fact row; stored alongside the declared columns.
ACTION = text_columns("action")
QUALITY_LOG = columns(
    log_id=LONG,
    source_table=TEXT,
    issue_type=TEXT,
    row_identifier=TEXT,
    detail=TEXT,
    logged_at=TIMESTAMP,
)
ALERT_CONTEXT = columns(
    alert_id=LONG,
    alert_date=DATE,
    channel_name=TEXT,
    metric=TEXT,
    relative_change=DoubleType(),
    orders_that_day=LONG,
    revenue_that_day=MONEY_TOTAL,
)

# The orders schema that the quality report validates against.
EXPECTED_ORDERS = StructType(
    [
        StructField("transaction_id", TEXT, nullable=False),
        StructField("customer_id", TEXT, nullable=False),
        StructField("order_timestamp", TIMESTAMP, nullable=False),
        StructField("channel", TEXT, nullable=False),
        StructField("revenue", MONEY, nullable=False),
        StructField("product", TEXT, nullable=True),
    ]
)
