"""Tests that Spark's workload scales with the result or batch size rather than the total data volume."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from tapewise.operators import ledgers
from tapewise.operators.buying import aggregate_buyers
from tapewise.operators.selling import match_sells
from tapewise.plans import signals, trading
from tapewise.schemas import ACCOUNTS_SCHEMA
from tests.tables import create_df, create_ticks_df


def iter_retained_stages(status_store, stage_ids: range) -> Iterator:
    """Yield the last attempt of each stage that is still in the status store.

    Long-running sessions evict skipped stages first, regardless of age. These did no work and are safe to omit.
    """
    for stage_id in stage_ids:
        try:
            yield status_store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise


@contextmanager
def measured(spark) -> Iterator[SimpleNamespace]:
    """Collect Spark metrics for the enclosed block.

    On exit, the yielded object holds the number of ``jobs``, the ``rows`` and ``bytes`` shuffled or written,
    and the total task ``cpu_seconds``.
    """
    spark_context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    scheduler = spark_context.dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    first_stage_id = scheduler.nextStageId()
    yield metrics
    spark_context.listenerBus().waitUntilEmpty()
    stages = list(
        iter_retained_stages(
            spark_context.statusStore(), range(first_stage_id, scheduler.nextStageId())
        )
    )
    metrics.jobs = scheduler.numTotalJobs() - first_job_id
    metrics.rows = sum(
        stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
    )
    metrics.bytes = sum(
        stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
    )
    metrics.cpu_seconds = sum(stage.executorCpuTime() for stage in stages) / 1e9


def test_sell_signals_are_not_compared_with_later_positions(any_spark):
    signals_df = any_spark.range(200_000).selectExpr(
        "id AS seq", "'A' AS symbol", "localtimestamp() AS ts", "-0.1D AS diff"
    )
    positions_df = signals_df.selectExpr(
        "seq + 199998 AS seq",
        "symbol name",
        "1L uid",
        "1D price",
        "1D quantity",
        "0.5D sell",
    )
    with measured(any_spark) as metrics:
        assert match_sells(signals_df, positions_df).count() == 1
    # Comparing all pairs would take several minutes of CPU time.
    assert metrics.cpu_seconds < 40


def test_signal_joins_few_blocks_regardless_of_buyer_count(spark):
    accounts_df = spark.range(20_000).selectExpr(
        "id % 97 / 100 AS buy", "id + 0.5D AS funds"
    )
    signal_df = spark.sql("SELECT 0.505D AS diff, 1000D AS price")
    block_count, buyer_count = (
        aggregate_buyers(signal_df, accounts_df, count("*").alias("n"))
        .agg(count("*"), F.sum("n"))
        .first()
    )
    assert buyer_count == accounts_df.filter("buy < 0.505 AND funds > 1000").count()
    assert block_count < 7 * 15


def test_hot_symbol_backtest_spreads_accounts_across_tasks(spark):
    accounts_df = create_df(
        spark, ACCOUNTS_SCHEMA, [(uid, "", 100.0 + uid, 0.0, 0.5) for uid in range(200)]
    )
    trades_df = ledgers.closed_loop_trades(
        create_ticks_df(spark, [10.001, 10] * 1000), accounts_df
    )
    trade_counts = (
        trades_df.groupBy("uid", spark_partition_id().alias("task")).count().collect()
    )
    assert [row["count"] for row in trade_counts] == [trade_counts[0]["count"]] * 200
    assert len({row.task for row in trade_counts}) >= 3


def test_cohort_count_scales_with_account_group_size(spark):
    sell_expr = "IF(id < 10000, 500D, id % 100 + 1) AS sell"
    accounts_df = spark.range(100_000).selectExpr(
        "id AS uid", "0D AS buy", "1D AS funds", sell_expr
    )
    assert ledgers._assign_cohorts(accounts_df).count() == 100 + 10


@pytest.mark.parametrize("sell", ["0.5D", "0.5D + id / 1e6D"])
def test_backtest_bytes_written_scale_with_ticks_plus_accounts(spark, sell):
    def measure_bytes_written(scale: int) -> int:
        price_expr = "IF(id % 7 = 6, 9D, 10D) AS price"
        ticks_df = spark.range(700 * scale).selectExpr(
            "id seq", "string(id DIV 7) symbol", price_expr, "localtimestamp() ts"
        )
        accounts_df = spark.range(500 * scale).selectExpr(
            "id uid", "rand(1) buy", "20 + rand(2) funds", f"{sell} AS sell"
        )
        with measured(spark) as metrics:
            assert ledgers.closed_loop_trades(ticks_df, accounts_df).count() == 2 * (
                100 * scale
            ) * (500 * scale)
        return metrics.bytes

    assert measure_bytes_written(4) <= 5 * measure_bytes_written(1)


@pytest.mark.parametrize(
    ("query", "most_jobs"),
    [
        (signals.tick_signals, 3),
        (trading.buy_transactions, 6),
        (trading.sell_transactions, 12),
        (trading.sell_unmatched, 12),
        (trading.trade_volume_estimate, 14),
    ],
)
def test_query_planning_stays_within_job_limit(spark, sample_dir, query, most_jobs):
    with measured(spark) as metrics:
        query(spark, sample_dir)
    assert metrics.jobs <= most_jobs
