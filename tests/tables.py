"""Helpers for creating, writing and reading small test tables."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewise.schemas import INPUT_SCHEMAS, LINES_SCHEMA, TICKS_SCHEMA

NOON = datetime(2024, 5, 6, 12)


def timestamp_at_minute(minute_offset: float) -> datetime:
    return NOON + timedelta(minutes=minute_offset)


def create_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_ticks_df(
    spark: SparkSession, prices: Iterable[float], symbols: str = "A"
) -> DataFrame:
    """Create one tick per minute, with sequence numbers starting at 0 and symbols assigned round-robin."""
    return create_df(
        spark,
        TICKS_SCHEMA,
        [
            (seq, symbols[seq % len(symbols)], price, timestamp_at_minute(seq))
            for seq, price in enumerate(prices)
        ],
    )


def create_lines_df(
    spark: SparkSession, values: Iterable[str | None], first_seq: int = 0
) -> DataFrame:
    return create_df(
        spark,
        LINES_SCHEMA,
        [
            (seq, timestamp_at_minute(seq), value)
            for seq, value in enumerate(values, first_seq)
        ],
    )


def write_tables(output_dir: Path, **tables: Iterable[tuple]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(INPUT_SCHEMAS[table_name], rows),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def to_records(table: pa.Table) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def read_records(data_dir: str, table_name: str) -> list[SimpleNamespace]:
    return to_records(pq.read_table(f"{data_dir}/{table_name}.parquet"))
