"""Replay historical tables through a streaming job, for backfills or testing.

The input is split into loads. The job is restarted for each load, as it would be by a scheduler,
and resumes from its checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.functions.bands import Bands
from tapewise.functions.times import micros, micros_sql
from tapewise.operators.loads import rows_per_load, load_boundaries
from tapewise.session import shuffle_partitions
from tapewise.sources.feeds import folder_stream
from tapewise.sources.folders import Folder
from tapewise.sources.scratch import create_scratch_dir, scratch_scope
from tapewise.streaming.job import StreamJob

LOAD_COLUMN = "load"

# Target one file per read task for each load, unless that would give files fewer rows than this.
MIN_FILE_ROWS = 20_000


def replay(job: StreamJob, df: DataFrame) -> DataFrame:
    """Stream ``df`` through the job in seq order and return the job's result."""
    return _run_replay(job, [_with_load_id(df)])


def replay_with_changes(
    job: StreamJob, lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Replay feed lines and account changes, delivering each change with the first load it affects."""
    lines = _with_load_id(lines)
    load_end_times = sorted(
        end
        for _, end in lines.groupBy(LOAD_COLUMN)
        .agg(F.max(micros("received_at")))
        .collect()
    )
    changes = Bands.of(load_end_times[:-1]).with_band(
        changes, LOAD_COLUMN, micros_sql("changed_at"), inclusive=False
    )
    return _run_replay(job, [lines, changes])


def _with_load_id(df: DataFrame) -> DataFrame:
    return Bands.of(load_boundaries(df, "seq")).with_band(df, LOAD_COLUMN, "seq")


def _run_replay(job: StreamJob, dfs: Sequence[DataFrame]) -> DataFrame:
    with scratch_scope():
        sources = [_ReplaySource(df) for df in dfs]
        for load_id in sorted(
            {load_id for source in sources for load_id in source.loads}
        ):
            job.run(*(source.deliver(load_id) for source in sources))
    return job.result()


class _ReplaySource:
    """A file stream source backed by a staged table partitioned by load ID."""

    def __init__(self, df: DataFrame):
        scratch_dir = Folder(
            df.sparkSession, create_scratch_dir(df.sparkSession, "replay")
        )
        self._pending = scratch_dir / "pending"
        self._inbox = (scratch_dir / "inbox").create()
        self._schema = df.drop(LOAD_COLUMN).schema
        rows_per_file = max(
            MIN_FILE_ROWS, rows_per_load(df) // shuffle_partitions(df.sparkSession)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            LOAD_COLUMN
        ).parquet(self._pending.path)
        self.loads = [
            int(name.removeprefix(f"{LOAD_COLUMN}="))
            for name in self._pending.names()
            if name.startswith(LOAD_COLUMN)
        ]

    def deliver(self, load_id: int) -> DataFrame:
        """Atomically move the load into the input directory and return a stream over that directory."""
        if load_id in self.loads:
            (self._pending / f"{LOAD_COLUMN}={load_id}").publish_as(
                self._inbox / str(load_id)
            )
        return folder_stream(self._inbox.spark, self._inbox.path, self._schema)
