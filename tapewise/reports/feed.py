"""Data quality and symbol distribution reports for the live feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, row_number

from tapewise.functions.times import day_of, micros
from tapewise.operators.parsing import is_late, line_order, parse_ticks

# Symbols with at least this fraction of a day's lines are always reported as hot; those below half of it never are.
HOT_SYMBOL_FRACTION = 0.005

# The sketch's count error is at most 3.5 / SKETCH_COUNTERS of a day's lines.
SKETCH_COUNTERS = 8192


def feed_health(lines: DataFrame) -> DataFrame:
    """Count duplicate, out-of-order, late and future-dated lines per symbol and arrival day."""
    ticks = line_order(lines).with_running(parse_ticks(lines), latest_ts=("max", "ts"))
    quote_keys = ["symbol", "ts", "price"]
    count_exprs = {
        "out_of_order": count_if(col("ts") < col("latest_ts")),
        "late": count_if(is_late()),
        "ahead": count_if(col("received_at") < col("ts")),
    }
    per_quote_and_day = ticks.groupBy(
        *quote_keys, day_of("received_at").alias("day")
    ).agg(
        F.min("seq").alias("seq"),
        count("*").alias("line_count"),
        F.max(micros("received_at") - micros("ts")).alias("max_delay_us"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    is_first_day = (
        row_number().over(Window.partitionBy(*quote_keys).orderBy("seq")) == 1
    )
    return (
        per_quote_and_day.withColumn(
            "repeats", col("line_count") - is_first_day.cast("int")
        )
        .groupBy("symbol", "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "repeats", *count_exprs)
            ),
            F.max("max_delay_us").alias("max_delay_us"),
        )
    )


def hot_symbols(lines: DataFrame) -> DataFrame:
    """Return each day's most frequent symbols, estimated with a fixed-size frequent-items sketch."""
    cutoff = 0.75 * HOT_SYMBOL_FRACTION
    top_symbols = F.expr(
        f"approx_top_k(symbol, {round(2 / HOT_SYMBOL_FRACTION)}, {SKETCH_COUNTERS})"
    )
    return (
        parse_ticks(lines)
        .groupBy(day_of("received_at").alias("day"))
        .agg(count("*").alias("day_lines"), top_symbols.alias("frequent"))
        .select("day", "day_lines", inline("frequent").alias("symbol", "estimate"))
        .filter(col("estimate") >= cutoff * col("day_lines"))
        .select("day", "symbol", "day_lines", "estimate")
    )
