"""Schemas of the tables that the library reads and writes.

``seq`` is the feed's arrival order. Timestamps have no time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
NUMBER = DoubleType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    return StructType([*schema, *struct(**columns)])


LINES_SCHEMA = struct(seq=LONG, received_at=TIME, value=TEXT)
TICKS_SCHEMA = struct(seq=LONG, symbol=TEXT, price=NUMBER, ts=TIME)
REJECTS_SCHEMA = struct(seq=LONG, value=TEXT, reason=TEXT)
SIGNALS_SCHEMA = struct(seq=LONG, symbol=TEXT, price=NUMBER, diff=NUMBER, ts=TIME)

# Lines consumed from a topic (`seq` is the fetch order), and the ticks and rejects stored from them.
DELIVERIES_SCHEMA = extend_schema(LINES_SCHEMA, partition_id=LONG, record_offset=LONG)
RECORD_TICKS_SCHEMA = extend_schema(TICKS_SCHEMA, partition_id=LONG, record_offset=LONG)
RECORD_REJECTS_SCHEMA = extend_schema(
    REJECTS_SCHEMA, partition_id=LONG, record_offset=LONG
)

# An account spends `funds` when a change exceeds `buy`; its positions sell on drops smaller than `sell`.
ACCOUNTS_SCHEMA = struct(uid=LONG, name=TEXT, funds=NUMBER, buy=NUMBER, sell=NUMBER)
ACCOUNT_CHANGES_SCHEMA = struct(
    change_id=LONG,
    uid=LONG,
    op=TEXT,
    changed_at=TIME,
    name=TEXT,
    funds=NUMBER,
    buy=NUMBER,
    sell=NUMBER,
)

# `name` is the symbol bought.
POSITIONS_SCHEMA = struct(
    uid=LONG, name=TEXT, price=NUMBER, quantity=NUMBER, ts=TIME, sell=NUMBER, seq=LONG
)

# `name` is the account's name on buys and the symbol on sells. `cost` uses the purchase price on both sides.
TRADES_SCHEMA = struct(
    uid=LONG,
    name=TEXT,
    cost=NUMBER,
    side=TEXT,
    symbol=TEXT,
    quantity=NUMBER,
    ts=TIME,
    seq=LONG,
)
TRADE_REPORT_COLUMNS = (
    "seq",
    "uid",
    "name",
    "cost",
    "side",
    "symbol",
    "quantity",
    "ts",
)

TICK_REVIEWS_SCHEMA = struct(seq=LONG, bad=FLAG)
CUSTOMERS_SCHEMA = struct(id=LONG, name=TEXT)
NAME_REQUESTS_SCHEMA = struct(request_id=LONG, name=TEXT)

INPUT_SCHEMAS = {
    "ticks": TICKS_SCHEMA,
    "tick_lines": LINES_SCHEMA,
    "user_settings": ACCOUNTS_SCHEMA,
    "settings_changes": ACCOUNT_CHANGES_SCHEMA,
    "positions": POSITIONS_SCHEMA,
    "trade_log": TRADES_SCHEMA,
    "tick_reviews": TICK_REVIEWS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "name_requests": NAME_REQUESTS_SCHEMA,
    "broker_lines": DELIVERIES_SCHEMA,
}
