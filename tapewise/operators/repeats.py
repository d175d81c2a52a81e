"""Replicate rows according to a count column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

MAX_EXPLODE_SIZE = 10_000


def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, exploding in two steps to limit the array size for large counts."""
    chunk_starts = sequence(lit(0), col(count_column) - 1, lit(MAX_EXPLODE_SIZE))
    chunk_size = least(col(count_column) - col("_start"), lit(MAX_EXPLODE_SIZE)).cast(
        "int"
    )
    return (
        df.filter(col(count_column) > 0)
        .withColumn("_start", explode(chunk_starts))
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .drop(count_column, "_start", "_copy")
    )
