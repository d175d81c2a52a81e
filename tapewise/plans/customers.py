"""Customer lookup queries."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.jobs.customers import answer_requests, deliver, look_up
from tapewise.sources.scratch import create_scratch_dir
from tapewise.sources.tables import read_table, read_tables


def customer_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers matching each predefined name to a separate output and return all written rows."""
    return deliver(
        spark,
        look_up(read_table(spark, data_dir, "customers")),
        create_scratch_dir(spark, "lookups"),
    )


def customer_bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers matching each requested name, along with any unmatched requests."""
    return answer_requests(*read_tables(spark, data_dir, "name_requests", "customers"))
