"""Scratch space for intermediate results, in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapewise.sources.folders import Folder
from tapewise.sources.tables import write_parquet

CHECKPOINT_DIR = "spark.checkpoint.dir"

_open_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_open_scope.reset, _open_scope.set(scope))
        yield


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory accessible to all executors and return its path.

    It is deleted when the active scratch scope exits, or on application exit if no scope is active.
    """
    scratch_dir = Folder(
        spark, f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    ).create()
    if scope := _open_scope.get():
        scope.callback(scratch_dir.file_system.delete, scratch_dir.location, True)
    else:
        scratch_dir.file_system.deleteOnExit(scratch_dir.location)
    return scratch_dir.path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage so they are computed once and survive executor loss.

    The result is bound to ``spark``, which defaults to the input DataFrame's session.
    """
    return write_parquet(
        rows, f"{create_scratch_dir(rows.sparkSession, 'step')}/rows", spark
    )


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapewise-"))
    return sc.getCheckpointDir()
