"""Turn raw feed lines, ``symbol,price,time``, into typed ticks or into reasons for rejecting them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    min_by,
    size,
    split,
    struct,
    substring_index,
    when,
)

from tapewise.functions.times import exceeds_duration
from tapewise.operators.ordering import KeyedOrder
from tapewise.operators.signals import arrival_order
from tapewise.sources.scratch import materialize

# The feed's field formats. Price and time may be padded with characters up to U+0020.
PADDING_PATTERN = r"[\x00-\x20]*+"
PRICE_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]?Infinity"
TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}(?:\.\d{1,9})?"
)

LATE_AFTER = timedelta(minutes=10)


class MalformedLineError(ValueError):
    """Raised when a feed line cannot be parsed in fail-fast mode."""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``symbol``, ``price``, ``ts`` and ``reason`` to batch or streaming lines.

    ``reason`` is null for a well-formed line. The symbol is kept as is, the timestamp is truncated to
    microseconds, and fields after the third are ignored.
    """
    fields = col("_fields")
    typed_fields = struct(
        size(fields).alias("_field_count"),
        get(fields, 0).alias("symbol"),
        _cast_if_matches(get(fields, 1), PRICE_PATTERN, "double").alias("price"),
        _cast_if_matches(get(fields, 2), TIMESTAMP_PATTERN, "timestamp_ntz").alias(
            "ts"
        ),
    )
    reason = (
        when(col("value").isNull(), "no_value")
        .when(col("_field_count") < 3, "too_few_fields")
        .when(col("price").isNull(), "bad_price")
        .when(col("ts").isNull(), "bad_time")
    )
    # inline() blocks predicate pushdown, so each line is parsed once rather than once per filter.
    return (
        lines.withColumn("_fields", split("value", ",", 4))
        .select(*lines.columns, inline(array(typed_fields)))
        .withColumn("reason", reason)
        .drop("_field_count")
    )


def parse_and_materialize(
    lines: DataFrame, fail_fast: bool = False, spark: SparkSession | None = None
) -> DataFrame:
    """Parse lines and materialize them in scratch storage for reuse. Only malformed lines keep their raw text.

    With ``fail_fast``, raise ``MalformedLineError`` for the earliest malformed line, if any.
    """
    malformed_text = when(col("reason").isNotNull(), col("value"))
    parsed = materialize(parse_lines(lines).withColumn("value", malformed_text), spark)
    if fail_fast:
        seq, reason = (
            select_malformed_lines(parsed)
            .agg(F.min("seq"), min_by("reason", "seq"))
            .first()
        )
        if seq is not None:
            raise MalformedLineError(f"line {seq} is malformed: {reason}")
    return parsed


def select_valid_ticks(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull()).drop("value", "reason")


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull()).select("seq", "value", "reason")


def parse_ticks(lines: DataFrame) -> DataFrame:
    """Parse lines into ticks, dropping malformed lines."""
    return select_valid_ticks(parse_lines(lines))


def parse_ticks_with_metrics(lines: DataFrame) -> DataFrame:
    """Parse ticks for a stream without a quarantine, reporting malformed lines in each batch's progress metrics."""
    malformed_seq = when(col("reason").isNotNull(), col("seq"))
    metrics = count(malformed_seq).alias("lines"), F.min(malformed_seq).alias(
        "first_seq"
    )
    return select_valid_ticks(parse_lines(lines).observe("malformed", *metrics))


def line_order(lines: DataFrame) -> KeyedOrder:
    """Return the per-symbol arrival order, measuring skew without fully parsing the lines."""
    return arrival_order(lines.withColumn("symbol", substring_index("value", ",", 1)))


def is_late() -> Column:
    return exceeds_duration("ts", "received_at", LATE_AFTER)


def _cast_if_matches(field: Column, pattern: str, data_type: str) -> Column:
    """Cast ``field`` only if it matches ``pattern``, since Spark's casts are more lenient than the feed format."""
    return when(
        field.rlike(rf"\A{PADDING_PATTERN}(?:{pattern}){PADDING_PATTERN}\z"),
        field.try_cast(data_type),
    )
