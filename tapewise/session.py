"""Spark session setup and library-specific configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the caller or spark-submit sets them. Streaming state never expires, so it is kept on disk.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class IntConfigEntry:
    """An integer Spark config entry, set with ``--conf`` or ``spark.conf.set``.

    These entries tune how work is distributed and never affect results.
    """

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with at most this many rows are too small to be worth splitting for skew.
MIN_HOT_ROWS = IntConfigEntry("spark.tapewise.minHotRows", 50_000)

# Tables up to this measured size are broadcast; larger ones are shuffled.
MAX_BROADCAST_BYTES = IntConfigEntry(
    "spark.tapewise.maxBroadcastBytes", 32 * 1024 * 1024
)

# Up to this many distinct thresholds are ranked inline in the query plan; ranking more requires a shuffle.
MAX_INLINE_LEVELS = IntConfigEntry("spark.tapewise.maxInlineLevels", 65_535)

# Approximate rows per batch when replaying a recorded table. A replay always uses at least two batches.
REPLAY_LOAD_ROWS = IntConfigEntry("spark.tapewise.replayLoadRows", 500_000_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    app_name: str, master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in DEFAULT_CONF.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark
