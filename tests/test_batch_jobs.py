"""Tests that batch jobs are idempotent, safe to retry after a failure and independent of how input is batched."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from tapewise.functions.numeric import classify_number, select_report_columns
from tapewise.jobs.archive import QuoteArchive
from tapewise.jobs.increment import IncrementalSignalJob
from tapewise.jobs.ingest import RecordIngest, TickIngest
from tapewise.jobs.restatement import Restatement
from tapewise.jobs.trade_log import TraderSummaries, write_deduplicated
from tapewise.operators.loads import split_into_loads
from tapewise.operators.parsing import (
    MalformedLineError,
    select_malformed_lines,
    parse_lines,
    parse_ticks,
)
from tapewise.plans import feed_sql
from tapewise.schemas import (
    ACCOUNTS_SCHEMA,
    DELIVERIES_SCHEMA,
    POSITIONS_SCHEMA,
    TICKS_SCHEMA,
)
from tapewise.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import NOON, create_df, create_lines_df, timestamp_at_minute

VALID_LINE = f"A,1,{NOON}"


@pytest.fixture
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "tick_lines")


def test_tick_ingest_deduplicates_overlapping_loads(spark, lines, tmp_path):
    for load_df in (lines.filter("seq % 2 = 0"), lines, lines):
        ingest = TickIngest(spark, str(tmp_path))
        ingest.add(load_df)
    assert_same_rows(ingest.ticks.read(), parse_ticks(lines).drop("received_at"))
    assert_same_rows(
        ingest.quarantine.read(), select_malformed_lines(parse_lines(lines))
    )


def test_record_ingest_writes_exactly_once_across_loads_and_partial_failure(
    spark, tmp_path
):
    first_df = create_df(
        spark, DELIVERIES_SCHEMA, [(1, NOON, VALID_LINE, 0, 7), (2, NOON, None, 1, 7)]
    )
    second_df = create_df(
        spark,
        DELIVERIES_SCHEMA,
        [(3 + partition, NOON, VALID_LINE, partition, 7) for partition in range(3)],
    )
    ingest = RecordIngest(spark, str(tmp_path))
    with patch.object(ingest.ticks, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        ingest.add(first_df)
    for load_df in (first_df, second_df):
        RecordIngest(spark, str(tmp_path)).add(load_df)
    assert_same_rows(
        ingest.ticks.read().select("seq", "partition_id"), [(1, 0), (5, 2)]
    )
    assert_same_rows(ingest.quarantine.read(), [(2, None, "no_value", 1, 7)])


def test_fail_fast_writes_nothing_for_malformed_load(spark, tmp_path):
    with pytest.raises(MalformedLineError):
        TickIngest(spark, str(tmp_path)).add(
            create_lines_df(spark, [VALID_LINE, None]), fail_fast=True
        )
    assert not list(tmp_path.iterdir())


def test_publishes_only_hours_without_malformed_lines(spark, tmp_path):
    lines_df = create_lines_df(
        spark, [VALID_LINE, VALID_LINE, VALID_LINE, None, VALID_LINE], first_seq=58
    )
    ingest = TickIngest(spark, str(tmp_path))
    assert_same_rows(
        ingest.add_clean_hours(lines_df),
        [(NOON, 2, 0, None, 2, True), (timestamp_at_minute(60), 3, 1, 61, 1, False)],
    )
    assert_same_rows(ingest.ticks.read().select("seq"), [(58,), (59,)])


def test_archive_merge_is_idempotent_and_order_independent(
    spark, lines, awkward_dir, tmp_path
):
    first_df, second_df = split_into_loads(lines, "seq")
    for load_df in (second_df, first_df, second_df):
        archive = QuoteArchive(spark, str(tmp_path))
        archive.start_from(read_table(spark, awkward_dir, "ticks"))
        archive.merge(load_df)
    assert_matches_sql(
        select_report_columns(archive.quotes.read()),
        feed_sql.TICK_ARCHIVE_MERGE,
        awkward_dir,
    )
    assert_matches_sql(archive.quarantine.read(), feed_sql.TICK_REJECTS, awkward_dir)


def test_incremental_signals_are_unaffected_by_batching_and_reruns(
    spark, lines, awkward_dir, tmp_path
):
    IncrementalSignalJob(spark, str(tmp_path)).start_from(
        read_table(spark, awkward_dir, "ticks")
    )
    first_df, second_df = split_into_loads(lines, "seq")
    for run_id, load_df in [
        (1, first_df),
        (1, first_df),
        (2, second_df),
        (1, first_df),
    ]:
        job = IncrementalSignalJob(spark, str(tmp_path))
        job.add(load_df, run_id)
    signals_df = select_report_columns(
        job.signals.read(),
        "seq",
        "symbol",
        "price",
        "diff",
        classify_number("diff"),
        "ts",
    )
    assert_matches_sql(
        signals_df,
        f"SELECT * EXCLUDE carried FROM ({feed_sql.SIGNAL_INCREMENT_JOB})",
        awkward_dir,
    )
    assert_matches_sql(job.quarantine.read(), feed_sql.TICK_REJECTS, awkward_dir)


def test_corrections_are_idempotent_and_cumulative(spark, tmp_path):
    ticks_df = create_df(
        spark,
        TICKS_SCHEMA,
        [(1, "A", 50.0, NOON), (2, "A", 9.0, timestamp_at_minute(1))],
    )
    archive_dfs = (
        ticks_df,
        create_df(spark, ACCOUNTS_SCHEMA, [(1, "one", 100.0, 5.0, 0.2)]),
        create_df(spark, POSITIONS_SCHEMA, []),
    )
    restatement = Restatement(spark, str(tmp_path), *archive_dfs)
    for _ in range(2):
        restatement.apply(create_lines_df(spark, [f"A,25,{NOON}", "malformed"]))
    expected_adjustments = [
        (1, "A", "buy", 1, 2.0, 50.0, -1),
        (2, "A", "sell", 1, 2.0, 50.0, -1),
        (1, "A", "buy", 1, 4.0, 25.0, 1),
    ]
    assert_same_rows(restatement.adjustments.read(), expected_adjustments)
    restatement.apply(create_lines_df(spark, [f"A,50,{NOON}"], first_seq=5))
    assert restatement.adjustments.loads() == ["0", "1"]
    assert restatement.net_adjustments().isEmpty()


def test_deduplicating_trade_log_again_removes_no_rows(spark, awkward_dir, tmp_path):
    deduplicated_df = write_deduplicated(
        read_table(spark, awkward_dir, "trade_log"), f"{tmp_path}/once"
    )
    assert_same_rows(
        write_deduplicated(deduplicated_df, f"{tmp_path}/twice"),
        deduplicated_df.withColumn("copies", lit(1)),
    )


def test_trader_sketches_merge_across_loads_and_days(spark, tmp_path):
    summaries = TraderSummaries(spark, str(tmp_path))
    for load_id, (first_uid, day) in enumerate([(0, 1), (50_000, 2), (25_000, 2)]):
        traders_df = spark.range(first_uid, first_uid + 100_000).toDF("uid")
        summaries.add(
            traders_df.selectExpr(
                "uid", "'A' AS symbol", f"TIMESTAMP_NTZ '2024-05-0{day}' AS ts"
            ),
            load_id,
        )
    first_day, second_day = (
        summaries.estimates()
        .orderBy("day")
        .select("trade_count", "traders", "traders_to_date")
        .collect()
    )
    assert tuple(first_day) == pytest.approx((100_000, 100_000, 100_000), rel=0.03)
    assert tuple(second_day) == pytest.approx((200_000, 125_000, 150_000), rel=0.03)
