"""Parquet output tables with idempotent writes, so retrying after a failure creates no duplicates.

Data is never overwritten or deleted. Each load is written to a hidden staging directory and then
renamed. Like Spark's streaming checkpoints, this requires a file system with atomic renames. Each
table supports a single writer at a time.
"""

import csv
import hashlib
import logging
import re
import sys
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tapewise.functions.versions import get_latest_per_key
from tapewise.sources.folders import Folder
from tapewise.sources.tables import empty_table

LOAD_PREFIX = "load="
LOADS_PER_COMPACTION = 16

log = logging.getLogger(__name__)


def safe_load_name(load_id: int | str) -> str:
    """Validate that a load ID is safe to use in a path and return it as a string."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", str(load_id), re.ASCII):
        raise ValueError(
            f"a load is named with letters, digits, '_', '.' and '-', not {load_id!r}"
        )
    return str(load_id)


def hashed_load_name(text: str) -> str:
    """Build a path-safe load name from the text's first alphanumeric characters and a hash of the full text."""
    prefix = re.sub(r"[^A-Za-z0-9]", "", text)[:24] or "text"
    return f"{prefix}-{hashlib.sha256(text.encode()).hexdigest()[:16]}"


def print_rows(df: DataFrame) -> None:
    """Print all rows to stdout as CSV, fetching one partition at a time."""
    csv.writer(sys.stdout, lineterminator="\n").writerows(df.toLocalIterator())


class AppendTable:
    """An append-only Parquet table whose writes are idempotent per load ID.

    Loads are stored in ``<path>/load=<name>``, so any Parquet reader can read the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, load_id: int | str) -> DataFrame:
        """Write ``df`` unless the load already exists, and return the stored load."""
        if self.has(load_id):
            log.info(
                "%s already holds load %s, which is left as it is",
                self.folder.path,
                load_id,
            )
        else:
            staging_dir = self.folder / f"_attempt-{uuid.uuid4().hex}"
            df.select(*self.schema.names).write.parquet(staging_dir.path)
            staging_dir.publish_as(Folder(self.spark, self._path(load_id)))
        return self.read([load_id])

    def append_missing(self, df: DataFrame) -> None:
        """Append only rows whose ``seq`` is not already in the table, so inputs may repeat or overlap."""
        load_ids = self.loads()
        if load_ids:
            min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
            df = df.join(
                self.read(load_ids).filter(col("seq").between(min_seq, max_seq)),
                "seq",
                "left_anti",
            )
        self.append(df, uuid.uuid4().hex)

    def has(self, load_id: int | str) -> bool:
        return Folder(self.spark, self._path(load_id)).exists()

    def loads(self) -> list[str]:
        return [
            name.removeprefix(LOAD_PREFIX)
            for name in self.folder.names()
            if name.startswith(LOAD_PREFIX)
        ]

    def read(self, load_ids: Iterable[int | str] | None = None) -> DataFrame:
        """Read the given loads, or all currently stored loads by default."""
        paths = [
            self._path(load_id)
            for load_id in (self.loads() if load_ids is None else load_ids)
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _path(self, load_id: int | str) -> str:
        return f"{self.folder.path}/{LOAD_PREFIX}{safe_load_name(load_id)}"


class HistoryTable(AppendTable):
    """An append-only table with tiered compaction, for history that a stream reads in every micro-batch.

    To avoid opening one directory per batch, every 16 numbered loads are copied into a hidden
    compacted load (a pack), every 16 packs into a larger one, and so on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        loads_per_pack: int = LOADS_PER_COMPACTION,
    ):
        super().__init__(spark, path, schema)
        self._packs = AppendTable(spark, f"{path}/_packs", schema)
        self._loads_per_pack = loads_per_pack
        self._known_to_writer: set[str] = set()

    def loads(self) -> list[str]:
        """Return the load IDs. The single writer caches them, so it lists the directory only once."""
        return sorted(self._known_to_writer) or super().loads()

    def append(self, df: DataFrame, load_id: int | str) -> DataFrame:
        stored_df = super().append(df, load_id)
        pack_size = self._loads_per_pack
        self._known_to_writer = {*self.loads(), str(load_id)}
        while isinstance(load_id, int) and (load_id + 1) % pack_size == 0:
            load_range = range(load_id + 1 - pack_size, load_id + 1)
            if set(map(str, load_range)) <= self._known_to_writer:
                self._packs.append(
                    self.read(load_range), f"{load_range.start}-{load_range.stop}"
                )
            pack_size *= self._loads_per_pack
        return stored_df

    def read(self, load_ids: Iterable[int | str] | None = None) -> DataFrame:
        remaining_ids = set(map(str, self.loads() if load_ids is None else load_ids))
        packs_to_read = []
        pack_ranges = {
            pack: range(*map(int, pack.split("-"))) for pack in self._packs.loads()
        }
        for pack in sorted(pack_ranges, key=lambda name: -len(pack_ranges[name])):
            compacted_ids = set(map(str, pack_ranges[pack]))
            if compacted_ids <= remaining_ids:
                remaining_ids -= compacted_ids
                packs_to_read.append(pack)
        df = super().read(sorted(remaining_ids))
        return df.union(self._packs.read(packs_to_read)) if packs_to_read else df


class UpsertTable:
    """A merge-on-read Parquet table with one current row per non-null key, versioned 0, 1, 2 ...

    Each version stores its changed rows. Every 2nd version also compacts the previous version,
    every 4th the previous three, and so on, so a read merges only a logarithmic number of
    directories and version 0 is never copied. Earlier versions remain readable, so a retried batch
    sees the same state as its first attempt.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self.schema = schema
        self._versions = AppendTable(spark, path, schema)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` unless the version already exists. Keys must be unique within ``df``."""
        self._require(version - 1)
        dfs_to_compact = [
            self._versions.read([v])
            for v in _versions_to_read(version - 1)
            if v not in _versions_to_read(version)
        ]
        self._versions.append(
            self._newest([df.select(*self.schema.names), *dfs_to_compact]), version
        )

    def has(self, version: int) -> bool:
        return self._versions.has(version)

    def next_version(self) -> int:
        return max(map(int, self._versions.loads()), default=-1) + 1

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``where`` is pushed down to the scan, so it may only use columns that never change for a key.
        """
        version = (self.next_version() if before is None else before) - 1
        self._require(version)
        version_dfs = [
            self._versions.read([v]) for v in _versions_to_read(version)
        ] or [self._versions.read([])]
        *delta_dfs, base_df = (
            version_dfs if where is None else (df.filter(where) for df in version_dfs)
        )
        if not delta_dfs:
            return base_df
        unchanged_df = base_df.join(
            reduce(DataFrame.union, delta_dfs), self.keys, "left_anti"
        )
        return self._newest(delta_dfs).unionByName(unchanged_df)

    def _require(self, version: int) -> None:
        if version >= 0 and not self.has(version):
            raise ValueError(
                f"{self._versions.folder.path} lacks version {version}; versions count up from 0"
            )

    def _newest(self, dfs_newest_first: Sequence[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) == 1:
            return dfs_newest_first[0]
        ranked_dfs = (
            df.withColumn("_recency", lit(-rank))
            for rank, df in enumerate(dfs_newest_first)
        )
        return get_latest_per_key(
            reduce(DataFrame.union, ranked_dfs), self.keys, ["_recency"]
        ).drop("_recency")


def _versions_to_read(version: int) -> list[int]:
    """Return the versions that make up the snapshot at ``version``, newest first, e.g. 7 -> [7, 6, 4, 0]."""
    if version <= 0:
        return [0] if version == 0 else []
    return [version, *_versions_to_read(version & (version - 1))]
