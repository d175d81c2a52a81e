"""Queries that update and validate account settings and analyze the trades they would trigger."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.numeric import select_report_columns
from tapewise.jobs.settings import SettingsStore
from tapewise.operators.loads import split_into_loads
from tapewise.reports import accounts as reports
from tapewise.sources.scratch import create_scratch_dir
from tapewise.sources.tables import read_table, read_tables


def settings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the settings in batches and return the current accounts."""
    accounts, changes = read_tables(
        spark, data_dir, "user_settings", "settings_changes"
    )
    store = SettingsStore(spark, create_scratch_dir(spark, "settings"))
    store.start_from(accounts)
    for batch in split_into_loads(changes, "change_id"):
        store.merge(batch)
    return select_report_columns(store.current())


def settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settings that prevent trading or could trigger unintended trades, one row per account and issue."""
    return reports.settings_issues(read_table(spark, data_dir, "user_settings"))


def buy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signals that exceed each configured buy threshold, and how many of them occur during warm-up."""
    return reports.threshold_sweep(
        *read_tables(spark, data_dir, "ticks", "user_settings")
    )


def signal_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the buy orders triggered by each signal."""
    return select_report_columns(
        reports.buy_totals_per_signal(
            *read_tables(spark, data_dir, "ticks", "user_settings")
        )
    )


def user_buy_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each account would spend and when it first exceeds its funds, which are never debited."""
    return reports.buy_exposure(*read_tables(spark, data_dir, "ticks", "user_settings"))


def legacy_buy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed and unintended buys per account to identify those affected by the legacy rules."""
    return reports.legacy_buy_gaps(
        *read_tables(spark, data_dir, "ticks", "user_settings")
    )
