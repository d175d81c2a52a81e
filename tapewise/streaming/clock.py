"""Feed time, derived from ``received_at``. Jobs use it instead of the wall clock so replays are deterministic."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tapewise.functions.times import interval, truncate_to_period, time_literal
from tapewise.schemas import LONG, TIME, struct
from tapewise.sources.outputs import UpsertTable

CLOCK_RESOLUTION = timedelta(minutes=10)

ARRIVALS_SCHEMA = struct(
    batch=LONG, period=TIME, first_seq=LONG, earliest=TIME, latest=TIME
)


class FeedClock:
    """Tracks each batch's arrival times in the ``clock`` table. Tolerates out-of-order ``received_at`` values."""

    def __init__(self, spark: SparkSession, output: str):
        self._arrivals = UpsertTable(
            spark, f"{output}/clock", ARRIVALS_SCHEMA, ["batch", "period"]
        )

    def record(self, ticks: DataFrame, batch_id: int) -> None:
        periods = ticks.groupBy(
            truncate_to_period("received_at", CLOCK_RESOLUTION).alias("period")
        ).agg(
            F.min("seq").alias("first_seq"),
            F.min("received_at").alias("earliest"),
            F.max("received_at").alias("latest"),
        )
        self._arrivals.upsert(
            periods.withColumn("batch", lit(batch_id).cast("long")), batch_id
        )

    def before_and_after(
        self, batch_id: int
    ) -> tuple[datetime | None, datetime | None]:
        """Return the running maximum of ``received_at`` before and after an already recorded batch."""
        previous_max = F.max(when(col("batch") < batch_id, col("latest")))
        return tuple(
            self._arrivals.read(before=batch_id + 1)
            .agg(previous_max, F.max("latest"))
            .first()
        )

    def reach_back(self, batch_id: int, lookback: timedelta) -> tuple[int, int | None]:
        """Return lower bounds on batch ID and seq for a batch's lookback window.

        Every tick before these bounds was received more than ``lookback`` before the batch's earliest tick.
        """
        arrivals = self._arrivals.read(before=batch_id + 1)
        (earliest,) = (
            arrivals.filter(col("batch") == batch_id).agg(F.min("earliest")).first()
        )
        recent_arrivals = arrivals.filter(
            col("latest") >= time_literal(earliest) - interval(lookback)
        )
        return tuple(
            recent_arrivals.agg(
                coalesce(F.min("batch"), lit(batch_id)), F.min("first_seq")
            ).first()
        )
