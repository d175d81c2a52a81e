"""Parquet read and write helpers. Inputs are validated against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tapewise.schemas import INPUT_SCHEMAS

# Allowed casts, from stored type to declared type.
TYPE_COERCIONS = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
    "decimal": "double",
    "timestamp": "timestamp_ntz",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def conform_to_schema(
    df: DataFrame, schema: StructType, source_name: str = "the table"
) -> DataFrame:
    """Validate, select and cast the columns in ``schema``, in schema order. Names match case-insensitively."""
    actual_types = {
        name.lower(): data_type.partition("(")[0] for name, data_type in df.dtypes
    }
    errors = []
    for field in schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower())
        if expected.partition("(")[0] not in (actual, TYPE_COERCIONS.get(actual)):
            errors.append(
                f"{field.name} should be {expected} but is {actual or 'missing'}"
            )
    if errors:
        raise SchemaMismatchError(
            f"{source_name} does not fit its schema: {'; '.join(errors)}"
        )
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.read.parquet(path), schema, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def write_parquet(
    df: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a new directory and read it back using ``spark``, which defaults to its own session."""
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )
