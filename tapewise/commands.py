"""Job entry points. Each command reads its inputs with the declared schemas and runs one job.

Database arguments are paths to JSON config files such as ``{"options": {"url": ..., "user": ...}}``.
"""

import json
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from pathlib import Path
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewise.jobs import customers, trading
from tapewise.jobs.archive import QuoteArchive
from tapewise.jobs.increment import IncrementalSignalJob
from tapewise.jobs.ingest import RecordIngest, TickIngest
from tapewise.jobs.restatement import Restatement
from tapewise.jobs.settings import SettingsStore
from tapewise.jobs.trade_log import TraderSummaries
from tapewise.models.bad_prints import score_bad_prints, train_bad_prints
from tapewise.models.logistic import ModelArtifacts
from tapewise.models.next_move import score_next_move, train_next_move
from tapewise.plans.catalog import QUERIES
from tapewise.schemas import (
    ACCOUNT_CHANGES_SCHEMA,
    ACCOUNTS_SCHEMA,
    CUSTOMERS_SCHEMA,
    DELIVERIES_SCHEMA,
    LINES_SCHEMA,
    POSITIONS_SCHEMA,
    TICKS_SCHEMA,
    TRADES_SCHEMA,
)
from tapewise.sources.database import Database, SourceQuery
from tapewise.sources.feeds import folder_stream, line_stream
from tapewise.sources.folders import Folder
from tapewise.sources.outputs import print_rows
from tapewise.sources.scratch import materialize
from tapewise.sources.tables import read_parquet, read_table, read_tables
from tapewise.streaming.alerts import BurstJob, ReversalJob, SilenceJob
from tapewise.streaming.job import RunOptions
from tapewise.streaming.signals import (
    DeduplicatedSignalJob,
    ExpiringSignalJob,
    SharedCursorJob,
    SignalJob,
)
from tapewise.streaming.symbol_state import SymbolStateJob
from tapewise.streaming.totals import HoldingsJob, PriceBarJob, SignalWindowJob
from tapewise.streaming.trading import EditLogTradingJob, LiveSettingsBuyJob, TradingJob

SIGNAL_JOBS = {
    "plain": SignalJob,
    "legacy": SharedCursorJob,
    "deduplicated": DeduplicatedSignalJob,
    "expiring": ExpiringSignalJob,
}
MONITORS = {
    "symbols": SymbolStateJob,
    "bars": PriceBarJob,
    "windows": SignalWindowJob,
    "bursts": BurstJob,
    "reversals": ReversalJob,
    "silences": SilenceJob,
}
SCORERS = {"next-move": score_next_move, "bad-prints": score_bad_prints}


def signals(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    kind: Annotated[str, SIGNAL_JOBS] = "plain",
    console: bool = False,
    source_options: str | None = None,
    name: str | None = None,
    every: str | None = None,
    fail_fast: bool = False,
) -> None:
    """Stream price lines and emit each tick's change relative to its symbol's last five prices.

    The source is a directory or kafka://<servers>/<topic>, with options read from a JSON file.
    --every sets the trigger interval; without it, the job processes the available data and stops.
    Restarts resume from the checkpoint. Malformed lines are quarantined unless --fail-fast is set.
    """
    lines = line_stream(spark, source, _read_options(source_options))
    SIGNAL_JOBS[kind](spark, output, console).run(
        lines, options=RunOptions(name, every, fail_fast)
    )


def trade(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    data_dir: str | None = None,
    write_database: str | None = None,
    read_database: str | None = None,
    settings_table: str = "user_settings",
    edits_table: str | None = None,
    positions_table: str = trading.POSITIONS_TABLE,
    trades_table: str = trading.TRADES_TABLE,
    legacy: bool = False,
    source_options: str | None = None,
    name: str | None = None,
    every: str | None = None,
    fail_fast: bool = False,
) -> None:
    """Stream price lines, buy for matching accounts and sell existing positions, with exactly-once semantics.

    With --data-dir, settings and initial positions are read from that directory and the book is stored
    in the output directory. With --write-database, settings, positions and trades are database tables,
    read through --read-database if set. Each micro-batch uses the current settings. With --edits-table,
    a settings change log, each line uses the settings in effect when it was received. See the signals
    command for the remaining options.
    """
    if bool(data_dir) == bool(write_database):
        raise ValueError("give either a data folder or a database to write to")
    if legacy and edits_table:
        raise ValueError("the legacy rules know no log of edits")
    primary, replica = (
        _load_database_endpoints(spark, write_database, read_database)
        if write_database
        else (None, None)
    )

    def read_input(table: str, schema: StructType) -> DataFrame:
        if data_dir:
            return read_parquet(spark, f"{data_dir}/{table}.parquet", schema)
        return replica.read(table, schema, split_by="uid")

    if data_dir:
        book = trading.Book.in_folder(spark, output).start_from(
            read_input(positions_table, POSITIONS_SCHEMA)
        )
    else:
        writer_id = Folder(spark, output).identity()
        book = trading.Book.in_database(
            primary, replica, writer_id, positions_table, trades_table
        )
    read_accounts = partial(read_input, settings_table, ACCOUNTS_SCHEMA)
    if edits_table:
        job = EditLogTradingJob(
            spark,
            output,
            read_accounts,
            partial(read_input, edits_table, ACCOUNT_CHANGES_SCHEMA),
            book,
        )
    else:
        job = TradingJob(spark, output, read_accounts, book, legacy)
    lines = line_stream(spark, source, _read_options(source_options), job.first_seq())
    job.run(lines, options=RunOptions(name, every, fail_fast))


def live_buys(
    spark: SparkSession,
    source: str,
    changes: str,
    accounts: str,
    output: str,
    *,
    source_options: str | None = None,
    every: str | None = None,
) -> None:
    """Stream price lines and a directory of account changes, and buy using the settings in effect at each line."""
    job = LiveSettingsBuyJob(
        spark, output, read_parquet(spark, accounts, ACCOUNTS_SCHEMA)
    )
    lines = line_stream(spark, source, _read_options(source_options))
    job.run(
        lines,
        folder_stream(spark, changes, ACCOUNT_CHANGES_SCHEMA),
        options=RunOptions(every=every),
    )


def monitor(
    spark: SparkSession,
    table: Annotated[str, MONITORS],
    source: str,
    output: str,
    *,
    source_options: str | None = None,
    every: str | None = None,
) -> None:
    """Stream price lines and maintain a table of symbol states, bars, signal counts or alerts."""
    lines = line_stream(spark, source, _read_options(source_options))
    MONITORS[table](spark, output).run(lines, options=RunOptions(every=every))


def holdings(
    spark: SparkSession, trades: str, output: str, *, every: str | None = None
) -> None:
    """Stream booked trades from a directory and maintain each account's net holdings."""
    HoldingsJob(spark, output).run(
        folder_stream(spark, trades, TRADES_SCHEMA), options=RunOptions(every=every)
    )


def ingest(
    spark: SparkSession, lines: str, output: str, *, fail_fast: bool = False
) -> None:
    """Ingest raw lines as typed ticks. Malformed lines are quarantined, or fail the load with --fail-fast."""
    TickIngest(spark, output).add(read_parquet(spark, lines, LINES_SCHEMA), fail_fast)


def ingest_clean_hours(spark: SparkSession, lines: str, output: str) -> None:
    """Ingest ticks from hours with no malformed lines, and print the validation result for every hour."""
    print_rows(
        TickIngest(spark, output)
        .add_clean_hours(read_parquet(spark, lines, LINES_SCHEMA))
        .orderBy("hour_start")
    )


def ingest_records(spark: SparkSession, deliveries: str, output: str) -> None:
    """Ingest lines fetched from a topic as typed ticks, deduplicating redelivered records."""
    RecordIngest(spark, output).add(read_parquet(spark, deliveries, DELIVERIES_SCHEMA))


def backfill(
    spark: SparkSession, data_dir: str, output: str, *, legacy: bool = False
) -> None:
    """Replay the tick archive through the trading rules and write the trades and positions."""
    trading.backfill(spark, data_dir, output, legacy)


def restate(spark: SparkSession, data_dir: str, lines: str, output: str) -> None:
    """Record the trades to cancel or book when raw lines correct archived prices."""
    archive_tables = read_tables(spark, data_dir, "ticks", "user_settings", "positions")
    Restatement(spark, output, *archive_tables).apply(
        read_parquet(spark, lines, LINES_SCHEMA)
    )


def continue_signals(
    spark: SparkSession, ticks: str, lines: str, run: int, output: str
) -> None:
    """Append signals for new lines. Run numbers start at 1, and only the first run reads the archived ticks."""
    job = IncrementalSignalJob(spark, output)
    if run == 1:
        job.start_from(read_parquet(spark, ticks, TICKS_SCHEMA))
    job.add(read_parquet(spark, lines, LINES_SCHEMA), run)


def merge_archive(spark: SparkSession, ticks: str, lines: str, output: str) -> None:
    """Upsert raw lines into a price table keyed by symbol and timestamp, initialized from the archived ticks."""
    archive = QuoteArchive(spark, output)
    archive.start_from(read_parquet(spark, ticks, TICKS_SCHEMA))
    archive.merge(read_parquet(spark, lines, LINES_SCHEMA))


def merge_settings(
    spark: SparkSession, accounts: str, changes: str, output: str
) -> None:
    """Merge a batch of changes into the settings table, initialized from the given accounts."""
    store = SettingsStore(spark, output)
    store.start_from(read_parquet(spark, accounts, ACCOUNTS_SCHEMA))
    store.merge(read_parquet(spark, changes, ACCOUNT_CHANGES_SCHEMA))


def summarize_traders(spark: SparkSession, trades: str, load: str, output: str) -> None:
    """Add a named load of trades to the daily HyperLogLog sketches of distinct traders per symbol."""
    TraderSummaries(spark, output).add(read_parquet(spark, trades, TRADES_SCHEMA), load)


def load_book(
    spark: SparkSession,
    trades: str,
    positions: str,
    load: str,
    write_database: str,
    *,
    read_database: str | None = None,
    positions_table: str = trading.POSITIONS_TABLE,
    trades_table: str = trading.TRADES_TABLE,
) -> None:
    """Append trades and positions to their database tables. Retries with the same load name are idempotent."""
    endpoints = _load_database_endpoints(spark, write_database, read_database)
    book = trading.Book.in_database(
        *endpoints, positions_table=positions_table, trades_table=trades_table
    )
    book.positions.append(read_parquet(spark, positions, POSITIONS_SCHEMA), load)
    book.trades.append(read_parquet(spark, trades, TRADES_SCHEMA), load)


def lookup(
    spark: SparkSession,
    source: str,
    *,
    names: Sequence[str] = customers.STANDING_NAMES,
    database: str | None = None,
    sql: bool = False,
    output: str | None = None,
) -> None:
    """Look up customers by name, and print the results or write them to --output, overwriting previous results.

    The source is a Parquet path. With --database it is a table name, or a query if --sql is also set.
    """
    if database:
        endpoint = Database.from_file(spark, database)
        candidates = materialize(
            customers.extract_named(
                endpoint, SourceQuery(source) if sql else source, *names
            )
        )
    else:
        candidates = read_parquet(spark, source, CUSTOMERS_SCHEMA)
    results = customers.look_up(candidates, names)
    if output:
        customers.deliver(spark, results, output)
    else:
        for df in results.values():
            print_rows(df)


def extract(
    spark: SparkSession,
    database: str,
    source: str,
    output: str,
    *,
    sql: bool = False,
    fields: str = "id bigint, name string",
    split_by: str = "id",
    view: str = customers.VIEW,
) -> None:
    """Extract the customer list from a database to a directory, overwriting previous output.

    The source is a table or, with --sql, a query run by the database. It must have the columns in --fields.
    If the schema includes the integer column --split-by, the read is range-partitioned on that column.
    """
    endpoint = Database.from_file(spark, database)
    schema = StructType.fromDDL(fields)
    partition_column = split_by if split_by in schema.names else None
    customers.extract_all(
        endpoint,
        SourceQuery(source) if sql else source,
        output,
        schema,
        partition_column,
        view,
    )


def train(
    spark: SparkSession,
    model: Annotated[str, SCORERS],
    data_dir: str,
    until: str,
    output: str,
) -> None:
    """Train a classifier on ticks before a cutoff such as 2024-05-01, and print its metrics on the remaining ticks."""
    training_end = datetime.fromisoformat(until)
    if model == "next-move":
        train_next_move(read_table(spark, data_dir, "ticks"), output, training_end)
    else:
        train_bad_prints(
            *read_tables(spark, data_dir, "ticks", "tick_reviews"), output, training_end
        )
    print(json.dumps(ModelArtifacts(spark, output).quality()))


def score(
    spark: SparkSession,
    model: Annotated[str, SCORERS],
    trained: str,
    ticks: str,
    output: str,
) -> None:
    """Score ticks with a classifier saved by the train command."""
    SCORERS[model](
        read_parquet(spark, ticks, TICKS_SCHEMA),
        ModelArtifacts(spark, trained).load_model(),
    ).write.parquet(output)


def query(
    spark: SparkSession,
    name: Annotated[str, QUERIES],
    data_dir: str,
    *,
    output: str | None = None,
) -> None:
    """Run a predefined query, and write the result to --output or show its first rows."""
    result = QUERIES[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _read_options(path: str | None) -> dict[str, str]:
    return json.loads(Path(path).read_text()) if path else {}


def _load_database_endpoints(
    spark: SparkSession, write_config_path: str, read_config_path: str | None
) -> tuple[Database, Database]:
    primary = Database.from_file(spark, write_config_path)
    return primary, (
        Database.from_file(spark, read_config_path) if read_config_path else primary
    )


COMMANDS = (
    signals,
    trade,
    live_buys,
    monitor,
    holdings,
    ingest,
    ingest_clean_hours,
    ingest_records,
    backfill,
    restate,
    continue_signals,
    merge_archive,
    merge_settings,
    summarize_traders,
    load_book,
    lookup,
    extract,
    train,
    score,
    query,
)
