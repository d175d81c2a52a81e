"""Ingest raw feed lines as typed ticks."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tapewise.functions.times import truncate_to_period
from tapewise.operators.deliveries import (
    RECORD_KEY,
    deduplicate_deliveries,
    offset_range_filter,
)
from tapewise.operators.parsing import (
    select_malformed_lines,
    parse_lines,
    parse_and_materialize,
    parse_ticks,
    select_valid_ticks,
)
from tapewise.schemas import (
    RECORD_REJECTS_SCHEMA,
    RECORD_TICKS_SCHEMA,
    REJECTS_SCHEMA,
    TICKS_SCHEMA,
)
from tapewise.sources.outputs import AppendTable
from tapewise.sources.scratch import materialize, scratch_scope

LOAD_PERIOD = timedelta(hours=1)


def quarantine_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table under ``output`` that stores malformed lines and their rejection reasons."""
    return AppendTable(spark, f"{output}/quarantine", REJECTS_SCHEMA)


class TickIngest:
    """Ingests lines into the ``ticks`` and ``quarantine`` tables, skipping lines that are already stored."""

    def __init__(self, spark: SparkSession, output: str):
        self.ticks = AppendTable(spark, f"{output}/ticks", TICKS_SCHEMA)
        self.quarantine = quarantine_table(spark, output)

    @scratch_scope()
    def add(self, lines: DataFrame, fail_fast: bool = False) -> None:
        """Append valid ticks and quarantine malformed lines. With ``fail_fast``, a malformed line fails the whole load."""
        parsed = parse_and_materialize(lines, fail_fast)
        self.quarantine.append_missing(select_malformed_lines(parsed))
        self.ticks.append_missing(select_valid_ticks(parsed))

    def add_rejects(self, lines: DataFrame) -> None:
        """Quarantine malformed lines without ingesting the valid ones."""
        self.quarantine.append_missing(select_malformed_lines(parse_lines(lines)))

    def add_clean_hours(self, lines: DataFrame) -> DataFrame:
        """Ingest only the arrival hours with no malformed lines, and return a validation summary for every hour."""
        hourly_lines = lines.withColumn(
            "hour_start", truncate_to_period("received_at", LOAD_PERIOD)
        )
        bad_seq = when(col("reason").isNotNull(), col("seq"))
        grouped_by_hour = parse_lines(hourly_lines).groupBy("hour_start")
        error_stats = materialize(
            grouped_by_hour.agg(
                count(bad_seq).alias("malformed"), F.min(bad_seq).alias("first_bad_seq")
            )
        )

        flagged_lines = hourly_lines.join(error_stats, "hour_start").withColumn(
            "accepted", col("malformed") == 0
        )
        self.ticks.append_missing(parse_ticks(flagged_lines.filter("accepted")))
        is_before_first_error = col("accepted") | (col("seq") < col("first_bad_seq"))
        return (
            flagged_lines.groupBy(
                "hour_start", "malformed", "first_bad_seq", "accepted"
            )
            .agg(
                count("*").alias("line_count"),
                count_if(is_before_first_error).alias("lines_before_stop"),
            )
            .select(
                "hour_start",
                "line_count",
                "malformed",
                "first_bad_seq",
                "lines_before_stop",
                "accepted",
            )
        )


class RecordIngest:
    """Ingests a topic's records into the ``ticks`` and ``quarantine`` tables, deduplicating redeliveries."""

    def __init__(self, spark: SparkSession, output: str):
        self.ticks = AppendTable(spark, f"{output}/ticks", RECORD_TICKS_SCHEMA)
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", RECORD_REJECTS_SCHEMA
        )

    @scratch_scope()
    def add(self, deliveries: DataFrame) -> None:
        """Append records not yet in either table. Loads must arrive in fetch order, but may repeat or overlap.

        The lookup of existing records is limited to the load's offset range, so its cost does not grow with the tables.
        """
        existing_keys = (
            self.ticks.read()
            .select(*RECORD_KEY)
            .union(self.quarantine.read().select(*RECORD_KEY))
        )
        new_records = deduplicate_deliveries(deliveries).join(
            existing_keys.filter(offset_range_filter(deliveries)),
            RECORD_KEY,
            "left_anti",
        )
        parsed = parse_and_materialize(new_records)
        load_id = uuid.uuid4().hex
        self.quarantine.append(parsed.filter("reason IS NOT NULL"), load_id)
        self.ticks.append(select_valid_ticks(parsed), load_id)
