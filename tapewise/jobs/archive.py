"""Maintain a tick archive with one price per symbol and timestamp, updated from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapewise.functions.times import time_literal
from tapewise.functions.versions import get_rows_to_upsert, get_latest_per_key
from tapewise.jobs.ingest import quarantine_table
from tapewise.operators.parsing import (
    select_malformed_lines,
    parse_and_materialize,
    select_valid_ticks,
)
from tapewise.schemas import LONG, NUMBER, TEXT, TIME, struct
from tapewise.sources.outputs import UpsertTable
from tapewise.sources.scratch import scratch_scope

QUOTE_KEY = ["symbol", "ts"]
QUOTES_SCHEMA = struct(symbol=TEXT, ts=TIME, price=NUMBER, seq=LONG, origin=TEXT)


class QuoteArchive:
    """Maintains the ``quotes`` and ``quarantine`` tables.

    Keeps the version of each quote with the highest ``seq``, preferring the feed on ties.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.quotes = UpsertTable(spark, f"{output}/quotes", QUOTES_SCHEMA, QUOTE_KEY)
        self.quarantine = quarantine_table(spark, output)

    def start_from(self, ticks: DataFrame) -> None:
        """Initialize the table from archived ticks, unless it is already initialized."""
        self.quotes.upsert(_get_latest_quotes(ticks, "archive"), version=0)

    @scratch_scope()
    def merge(self, lines: DataFrame) -> None:
        """Upsert only new or corrected quotes. Merging the same lines again is idempotent."""
        parsed = parse_and_materialize(lines)
        self.quarantine.append_missing(select_malformed_lines(parsed))
        incoming = _get_latest_quotes(select_valid_ticks(parsed), "feed")
        min_ts, max_ts = map(
            time_literal,
            select_valid_ticks(parsed).agg(F.min("ts"), F.max("ts")).first(),
        )
        existing = self.quotes.read(where=col("ts").between(min_ts, max_ts))
        self.quotes.upsert(
            get_rows_to_upsert(incoming, existing, QUOTE_KEY, ["seq", "origin"]),
            self.quotes.next_version(),
        )


def _get_latest_quotes(ticks: DataFrame, origin: str) -> DataFrame:
    return get_latest_per_key(
        ticks.select(*QUOTE_KEY, "price", "seq"), QUOTE_KEY, ["seq"]
    ).withColumn("origin", lit(origin))
