"""Simulate cash-constrained trading: each buy reduces the available cash, and sells close at the market price.

A ledger depends on all its earlier trades, so its ticks must be processed sequentially. Preprocessing runs
in parallel, with hot keys split: accounts with similar settings form cohort groups (the ``team`` column), and
ticks on which no account in a group can trade are pruned. The remaining ticks are scanned in order,
vectorized over the group's accounts. An expensive scan is split by account across several tasks.

Adding accounts grows the groups rather than their number, and a task receives a group's accounts once for
all its scans. Shuffle size is therefore O(ticks + accounts) rather than O(ticks * accounts).
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nanvl,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from tapewise.functions.numeric import is_finite, or_zero, round_down
from tapewise.functions.times import day_of
from tapewise.operators.account_grid import AccountGrid, can_buy
from tapewise.operators.hot_keys import SPLIT_ID, target_slice_count
from tapewise.operators.joins import broadcast_if_small
from tapewise.operators.ordering import KeyedOrder
from tapewise.operators.scanning import Batches
from tapewise.operators.selling import can_sell
from tapewise.operators.signals import (
    arrival_order,
    is_sell_side,
    is_tradable,
    with_signals,
)
from tapewise.schemas import DAY, LONG, NUMBER, TEXT, struct
from tapewise.session import MIN_HOT_ROWS, shuffle_partitions
from tapewise.sources.scratch import materialize

# A cohort is the accounts packed into one row. A cohort group is the cohorts that a task holds in memory.
COHORT_SIZE = 1024
TEAM_SIZE = 2**20

# The cost per tick is roughly constant up to this many accounts, so scans are not split any further.
MIN_PART_SIZE = 32

# The cash left after a buy is below the price, up to a rounding error of less than this fraction of the funds.
ROUNDING_TOLERANCE = 2.0**-50

# Flush buffered trades to Spark once there are this many.
TRADE_BATCH_SIZE = 2**16

STEP_FIELDS = dict(seq=LONG, symbol=TEXT, day=DAY, price=NUMBER, diff=NUMBER)
LEDGER_TRADES_SCHEMA = struct(
    **STEP_FIELDS, uid=LONG, quantity=NUMBER, cash_after=NUMBER
)


def closed_loop_trades(ticks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Simulate each account's trades per symbol, starting every symbol with the account's funds as cash."""
    dated_ticks = ticks.withColumn("day", day_of("ts"))
    order = arrival_order(dated_ticks)
    return _run_ledgers(with_signals(dated_ticks, order), accounts, order)


def daily_budget_buys(ticks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Simulate each account's buys across symbols, resetting its cash to its funds every day. Nothing is sold."""
    dated_ticks = ticks.withColumn("day", day_of("ts"))
    buy_only_accounts = accounts.withColumn("sell", lit(None).cast("double"))
    return _run_ledgers(
        with_signals(dated_ticks),
        buy_only_accounts,
        KeyedOrder.measure(dated_ticks, ["day"], "seq"),
    )


def _run_ledgers(
    signals: DataFrame, accounts: DataFrame, order: KeyedOrder
) -> DataFrame:
    """Simulate one ledger per account and partition key of ``order``, and return the trades."""
    scan_keys = [*order.keys, "team"]
    num_tasks = shuffle_partitions(signals.sparkSession)
    cohorts = _numbered(
        _assign_cohorts(accounts.filter(can_buy() & is_finite("funds"))), "cohort"
    )
    groups = _numbered(_group_cohorts(cohorts), "team")
    candidates = _join_candidate_ticks(
        signals.filter(is_tradable()).select(*STEP_FIELDS), groups
    )
    steps = materialize(
        _prune_redundant_ticks(candidates, order).select("team", *STEP_FIELDS)
    )

    scans = materialize(
        steps.groupBy(*scan_keys).count().join(groups.select("team", "size"), "team")
    )
    skewed_scans = broadcast(_find_skewed_scans(scans, scan_keys))

    def assign_tasks(df: DataFrame) -> DataFrame:
        task_id = pmod(F.hash(*scan_keys) + col("part"), lit(num_tasks)).cast("int")
        return (
            df.join(skewed_scans, xxhash64(*scan_keys) == col("walk"), "left")
            .withColumn("parts", coalesce("parts", lit(1)))
            .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
            .select(*df.columns, "part", "parts", task_id.alias("task"))
        )

    start_markers = assign_tasks(scans.select(*scan_keys))
    members = groups.select("team", explode("cohorts").alias("cohort")).join(
        cohorts.hint("merge"), "cohort"
    )
    task_members = broadcast_if_small(
        start_markers.select("team", "task").distinct()
    ).join(members, "team")
    return (
        assign_tasks(steps)
        .unionByName(start_markers, allowMissingColumns=True)
        .unionByName(
            task_members.select("team", "task", "members"), allowMissingColumns=True
        )
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions(
            *map(asc_nulls_first, ["task", "team", "part", *order.keys, "seq", "price"])
        )
        .mapInArrow(_simulate_trades, LEDGER_TRADES_SCHEMA)
    )


def _find_skewed_scans(scans: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``parts`` for scans exceeding one slice of the total cost (ticks * accounts), so the result is small."""
    spark = scans.sparkSession
    cost = col("count") * col("size")
    slice_cost = max(
        scans.agg(or_zero(F.sum(cost))).first()[0] / target_slice_count(spark),
        MIN_HOT_ROWS.get(spark),
    )
    num_parts = ceil(
        least(
            cost / slice_cost,
            col("size") / MIN_PART_SIZE,
            lit(shuffle_partitions(spark)),
        )
    )
    return (
        scans.filter(num_parts > 1)
        .groupBy(xxhash64(*keys).alias("walk"))
        .agg(F.max(num_parts).alias("parts"))
    )


def _assign_cohorts(accounts: DataFrame) -> DataFrame:
    """Group accounts by their sell threshold or, if they never sell, by the magnitude of their buy threshold.

    Each group is sharded into a number of cohorts proportional to its size.
    """
    grouped = accounts.withColumn("sell", when(can_sell(), col("sell"))).withColumn(
        "_group",
        F.struct(
            "sell", when(col("sell").isNull(), _log2_bucket("buy")).alias("octave")
        ),
    )
    member = F.struct(
        "uid", "buy", or_zero("sell").alias("sell"), col("funds").alias("cash")
    )
    return _group_by_shard(grouped, "uid", count("*") / COHORT_SIZE).agg(
        F.min("sell").alias("sell"),
        F.min("buy").alias("lowest_buy"),
        F.max("buy").alias("highest_buy"),
        F.max("funds").alias("most_funds"),
        count("*").alias("size"),
        collect_list(member).alias("members"),
    )


def _group_cohorts(cohorts: DataFrame) -> DataFrame:
    """Group cohorts by the magnitude of their sell threshold or, if they never sell, of their buy threshold."""
    never_sells = col("sell").isNull().alias("never_sells")
    grouped = cohorts.withColumn(
        "_group", F.struct(never_sells, _log2_bucket(coalesce("sell", "lowest_buy")))
    )
    return _group_by_shard(grouped, "cohort", F.sum("size") / TEAM_SIZE).agg(
        F.min("sell").alias("lowest_sell"),
        F.max("sell").alias("sell"),
        F.min("lowest_buy").alias("lowest_buy"),
        F.max("highest_buy").alias("highest_buy"),
        F.max("most_funds").alias("most_funds"),
        F.sum("size").alias("size"),
        collect_list("cohort").alias("cohorts"),
    )


def _log2_bucket(threshold: Column | str) -> Column:
    return F.struct(
        signum(threshold).alias("sign"),
        round_down(log2(F.abs(threshold))).alias("power"),
    )


def _group_by_shard(df: DataFrame, key: str, num_shards: Column) -> GroupedData:
    """Hash-shard each ``_group`` by ``key``. The aggregate expression ``num_shards`` gives its shard count."""
    shard_counts = df.groupBy("_group").agg(ceil(num_shards).alias("_shards"))
    shard = pmod(F.hash(key), "_shards").alias("_shard")
    return df.join(broadcast_if_small(shard_counts), "_group").groupBy("_group", shard)


def _numbered(shards: DataFrame, name: str) -> DataFrame:
    """Assign each shard a unique ID in column ``name`` and materialize the result."""
    return materialize(
        shards.drop("_group", "_shard").withColumn(name, monotonically_increasing_id())
    )


def _join_candidate_ticks(signals: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each cohort group to the ticks that pass at least one of its accounts' thresholds.

    The sell condition is rewritten as a buy condition, ``-sell < diff``, so one join covers both sides.
    """
    never_sells = col("sell").isNull()
    infinity = lit(math.inf)
    max_cash = when(never_sells, col("most_funds")).otherwise(infinity)
    buys = groups.withColumns(
        {"selling": lit(False), "buy": col("lowest_buy"), "funds": max_cash}
    )
    sells = groups.filter(~never_sells).withColumns(
        {"selling": lit(True), "buy": -nanvl("sell", infinity), "funds": infinity}
    )
    rules = buys.unionByName(sells).select(
        "team", "sell", "lowest_sell", "highest_buy", "selling", "buy", "funds"
    )
    # Clamp ``diff``: a NaN threshold sells even on a drop to -Infinity, but no ``buy`` can be less than that.
    clamped = signals.withColumns(
        {"drop": -col("diff"), "diff": greatest("diff", lit(-sys.float_info.max))}
    )
    triggers_sell = col("selling") & (col("sell") > col("drop"))
    matches_side = when(is_sell_side(), triggers_sell).otherwise(~col("selling"))
    return AccountGrid(rules).matches(clamped).filter(matches_side)


def _prune_redundant_ticks(candidates: DataFrame, order: KeyedOrder) -> DataFrame:
    """Drop ticks that cannot trigger a trade because of an earlier tick in the same split.

    A sell tick is redundant right after one that already triggered all its sellers. In a buy-only group,
    a tick that passes every account's threshold leaves too little cash to buy at any higher price.
    """
    window = Window.partitionBy(*order.keys, "team", SPLIT_ID).orderBy("seq")
    all_buy_price = when(
        col("sell").isNull() & (col("highest_buy") < col("diff")), col("price")
    )
    min_prior_price = F.min(all_buy_price).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_drop = lag(when(col("selling"), col("drop"))).over(window)
    already_sold = col("selling") & (
        (previous_drop <= col("drop")) | (previous_drop < col("lowest_sell"))
    )
    unaffordable = col("price") > min_prior_price + F.abs("funds") * ROUNDING_TOLERANCE
    return (
        order.hot.with_piece(candidates)
        .withColumn("_idle", already_sold | unaffordable)
        .filter("_idle IS NOT TRUE")
    )


class _Ledgers:
    """Cash and positions of the accounts in one scan, sorted by ascending ``buy`` threshold.

    The most active accounts come first, so each tick only needs to check a prefix of the arrays.
    """

    def __init__(
        self, uids: np.ndarray, buy: np.ndarray, sell: np.ndarray, cash: np.ndarray
    ):
        self.uids = uids
        self.buy = buy
        self.sell = sell
        self.cash = cash.copy()
        self.units = np.zeros(len(uids))
        self.last_holder = -1

    def trade(self, price: float, diff: float) -> tuple[np.ndarray, ...] | None:
        """Buy on a rise or sell on a drop. Return the uids, traded quantities and new cash, or None if none trade."""
        traders = self._sellers(-diff) if diff < 0 else self._buyers(price, diff)
        if not len(traders):
            return None
        cash = self.cash[traders]
        units = self.units[traders]
        if diff < 0:
            quantities = units
            cash = cash + units * price
            units = 0.0
        else:
            quantities = np.floor(cash / price)
            cash = cash - quantities * price
            units = units + quantities
        self.cash[traders], self.units[traders] = cash, units
        return self.uids[traders], quantities, cash

    def _buyers(self, price: float, diff: float) -> np.ndarray:
        # Negate the comparison so that NaN is greater than every number, consistent with ``searchsorted``.
        (buyers,) = (~(self.cash[: self.buy.searchsorted(diff)] <= price)).nonzero()
        if len(buyers):
            self.last_holder = max(self.last_holder, buyers[-1])
        return buyers

    def _sellers(self, drop: float) -> np.ndarray:
        (holders,) = (self.units[: self.last_holder + 1] != 0).nonzero()
        hold_mask = self.sell[holders] <= drop
        remaining_holders = holders[hold_mask]
        self.last_holder = remaining_holders[-1] if len(remaining_holders) else -1
        return holders[~hold_mask]


class _LedgerScanner:
    """Reads a task's rows: each cohort group's accounts, then its scans, each starting with a null-price marker row."""

    def __init__(self):
        self.arrived = []
        self.team = []
        self.ledgers = None

    def trades(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the row index, uids, traded quantities and new cash for each row that triggers a trade."""
        columns = batch["price"].is_valid(), batch["price"], batch["diff"]
        for row_index, (is_tick, price, diff) in enumerate(
            zip(*map(_to_list, columns))
        ):
            if is_tick:
                if trade := self.ledgers.trade(price, diff):
                    yield row_index, *trade
            elif (members := batch["members"][row_index]).is_valid:
                self.arrived.append(members.values)
            else:
                self._open(
                    batch["part"][row_index].as_py(), batch["parts"][row_index].as_py()
                )

    def _open(self, part: int, num_parts: int) -> None:
        if self.arrived:
            self.team = [
                field.to_numpy()
                for field in pa.concat_arrays(self.arrived).sort(by="buy").flatten()
            ]
            self.arrived = []
        self.ledgers = _Ledgers(*(field[part::num_parts] for field in self.team))


def _simulate_trades(batches: Batches) -> Batches:
    """Scan a partition's ticks in order and yield the resulting trades in batches of bounded size."""
    scanner = _LedgerScanner()
    for batch in batches:
        trades, trade_count = [], 0
        for trade in scanner.trades(batch):
            trades.append(trade)
            trade_count += len(trade[-1])
            if trade_count >= TRADE_BATCH_SIZE:
                yield _build_trade_batch(trades, batch)
                trades, trade_count = [], 0
        if trades:
            yield _build_trade_batch(trades, batch)


def _build_trade_batch(trades: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
    row_indices, *columns = zip(*trades)
    ticks = batch.select(list(STEP_FIELDS)).take(
        np.repeat(row_indices, list(map(len, columns[0])))
    )
    return pa.record_batch(
        [*ticks.columns, *map(np.concatenate, columns)], LEDGER_TRADES_SCHEMA.names
    )


def _to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list via NumPy, which is many times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()
