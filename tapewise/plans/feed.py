"""Batch queries on the raw feed. Tables are written to scratch storage, and non-finite values are reported as null."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.numeric import classify_number, select_report_columns
from tapewise.jobs.archive import QuoteArchive
from tapewise.jobs.increment import IncrementalSignalJob
from tapewise.jobs.ingest import RecordIngest, TickIngest
from tapewise.operators.loads import split_into_loads
from tapewise.reports import feed as reports
from tapewise.reports import topic
from tapewise.sources.scratch import create_scratch_dir
from tapewise.sources.tables import read_table


def tick_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as typed ticks, quarantine malformed lines, and return the stored ticks."""
    ingest = TickIngest(spark, create_scratch_dir(spark, "ingest"))
    ingest.add(read_table(spark, data_dir, "tick_lines"))
    return select_report_columns(
        ingest.ticks.read(), "seq", "symbol", "price", classify_number("price"), "ts"
    )


def tick_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and return them with their rejection reasons."""
    ingest = TickIngest(spark, create_scratch_dir(spark, "rejects"))
    ingest.add_rejects(read_table(spark, data_dir, "tick_lines"))
    return ingest.quarantine.read()


def tick_feed_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the hours with no malformed lines and report the first malformed line of each rejected hour."""
    ingest = TickIngest(spark, create_scratch_dir(spark, "strict-ingest"))
    return ingest.add_clean_hours(read_table(spark, data_dir, "tick_lines"))


def tick_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the archive and return the latest price for each symbol and timestamp."""
    archive = QuoteArchive(spark, create_scratch_dir(spark, "archive"))
    archive.start_from(read_table(spark, data_dir, "ticks"))
    archive.merge(read_table(spark, data_dir, "tick_lines"))
    return select_report_columns(archive.quotes.read())


def signal_increment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize state from the archive's latest prices, then compute the feed's signals incrementally."""
    job = IncrementalSignalJob(spark, create_scratch_dir(spark, "increments"))
    job.start_from(read_table(spark, data_dir, "ticks"))
    job.add(read_table(spark, data_dir, "tick_lines"), run=1)
    return select_report_columns(
        job.signals.read(),
        "seq",
        "symbol",
        "price",
        "diff",
        classify_number("diff"),
        "ts",
        "carried",
    )


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, out-of-order and duplicate ticks per symbol and day, since signals depend on arrival order."""
    return reports.feed_health(read_table(spark, data_dir, "tick_lines"))


def hot_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols that account for roughly 0.5% or more of a day's lines, with approximate counts."""
    return reports.hot_symbols(read_table(spark, data_dir, "tick_lines"))


def broker_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a topic's records in batches, deduplicate redeliveries, and return the stored ticks."""
    ingest = RecordIngest(spark, create_scratch_dir(spark, "record-ingest"))
    for batch in split_into_loads(read_table(spark, data_dir, "broker_lines"), "seq"):
        ingest.add(batch)
    columns = (
        "partition_id",
        "record_offset",
        "seq",
        "symbol",
        "price",
        classify_number("price"),
        "ts",
    )
    return select_report_columns(ingest.ticks.read(), *columns)


def broker_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, redeliveries, skipped offsets and backdated records per topic partition and day."""
    return topic.partition_health(read_table(spark, data_dir, "broker_lines"))


def broker_redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signals per symbol that are added, changed or switch side if redeliveries are not deduplicated."""
    return topic.redelivery_impact(read_table(spark, data_dir, "broker_lines"))
