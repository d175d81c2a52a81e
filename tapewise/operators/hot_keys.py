"""Detect keys that are too large for one task, and range-partition their rows into splits by a sort column.

Split boundaries come from a bounded sample. The sample only affects how work is distributed: results are
exact regardless of which rows it contains.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tapewise.functions.bands import Bands
from tapewise.functions.times import micros_sql
from tapewise.session import MIN_HOT_ROWS, shuffle_partitions

SPLIT_ID = "_piece"
IS_OVERLAP = "_borrowed"

# A key is hot if its rows exceed one slice: a quarter of a shuffle partition, capped at MAX_SLICE_ROWS.
SLICES_PER_PARTITION = 4
MAX_SLICE_ROWS = 4_000_000
SPLITS_PER_SLICE = 2

# These bound the sample size and the number of hot keys and split boundaries, regardless of input size.
MAX_SLICES = 65_536
SAMPLE_ROWS_PER_SLICE = 512
MAX_SAMPLE_ROWS = 4_000_000


def target_slice_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the number of equal work slices needed to keep every task busy without overloading any."""
    return min(
        max(
            SLICES_PER_PARTITION * shuffle_partitions(spark),
            row_count // MAX_SLICE_ROWS,
        ),
        MAX_SLICES,
    )


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The keys with more than ``share_rows`` rows. Falsy if there are none.

    A row's position is its value in the sort column. ``places`` maps the hash of each hot key to its
    distinct sampled positions, in ascending order.
    """

    hash_sql: str = "0"
    place_sql: str = "0"
    places: Mapping[int, np.ndarray] = field(default_factory=dict)
    places_per_piece: int = 1
    share_rows: float = math.inf

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], column: str) -> "HotKeys":
        """Detect hot keys to split by a numeric or timestamp ``column``. With no ``keys``, all rows share one key."""
        spark, row_count = df.sparkSession, df.count()
        slice_rows = max(
            row_count / target_slice_count(spark, row_count),
            MIN_HOT_ROWS.get(spark) if keys else 1,
        )
        if row_count <= slice_rows:
            return cls()

        hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys) or '0'})"
        is_timestamp = dict(df.dtypes)[column] == "timestamp_ntz"
        position_sql = micros_sql(column) if is_timestamp else f"double(`{column}`)"
        fraction = min(
            1.0, SAMPLE_ROWS_PER_SLICE / slice_rows, MAX_SAMPLE_ROWS / row_count
        )
        sample = (
            df.select(*keys, column)
            .sample(fraction=fraction, seed=0)
            .selectExpr(hash_sql, position_sql)
            .toArrow()
        )
        positions = _hot_key_positions(
            *(values.to_numpy() for values in sample.columns), slice_rows * fraction
        )
        return cls(
            hash_sql,
            position_sql,
            positions,
            math.ceil(slice_rows * fraction / SPLITS_PER_SLICE),
            slice_rows,
        )

    def __bool__(self) -> bool:
        return bool(self.places)

    def is_hot(self) -> Column:
        return (
            expr(f"{self.hash_sql} IN ({', '.join(map(str, self.places))})")
            if self
            else lit(False)
        )

    def with_piece(self, df: DataFrame) -> DataFrame:
        """Add each row's split ID, which increases with position within a hot key and is constant for other keys."""
        return self._cuts(self.places_per_piece).with_band(
            df, SPLIT_ID, self.hash_sql, self.place_sql
        )

    def with_overlap(self, df: DataFrame, before: int, after: int) -> DataFrame:
        """Split the measured rows, padding each split with at least ``before`` and ``after`` ``IS_OVERLAP`` rows.

        Sampled rows exist in the input, so the range from the n-th sampled position before a boundary contains
        at least n rows. Replicating that range avoids a second pass. Each row of overlap adds 0.4% to a
        hot key's row count, and up to 3% on the largest inputs, where the sample is sparser.
        """
        split_size = max(self.places_per_piece, before, after)
        band_exprs = (self.hash_sql, self.place_sql)
        boundaries = self._cuts(split_size)
        first_split = "_home"
        last_split = "_home"
        if boundaries and before:
            near_end = self._cuts(split_size, -before).passed_sql("_home", *band_exprs)
            last_split = f"IF({near_end}, _home + 1, _home)"
        if boundaries and after:
            far_from_start = self._cuts(split_size, after - 1).passed_sql(
                "_home - 1", *band_exprs, inclusive=False
            )
            first_split = f"IF(NOT ({far_from_start}), _home - 1, _home)"
        return (
            boundaries.with_band(df, "_home", *band_exprs)
            .withColumn(
                SPLIT_ID, expr(f"explode(sequence({first_split}, {last_split}))")
            )
            .select(*df.columns, SPLIT_ID, expr(f"{SPLIT_ID} <> _home AS {IS_OVERLAP}"))
        )

    def _cuts(self, split_size: int, offset: int = 0) -> Bands:
        """Return boundaries for splits of at least ``split_size`` sampled positions, shifted by ``offset`` of them."""
        hashes, boundaries = [], []
        for key_hash, positions in self.places.items():
            num_splits = len(positions) // split_size
            for split in range(1, num_splits):
                hashes.append(key_hash)
                boundaries.append(
                    positions[split * len(positions) // num_splits + offset]
                )
        return Bands(np.array(hashes), np.array(boundaries))


def _hot_key_positions(
    hashes: np.ndarray, positions: np.ndarray, threshold: float
) -> dict[int, np.ndarray]:
    sort_indices = np.argsort(hashes)
    keys, starts, counts = np.unique(
        hashes[sort_indices], return_index=True, return_counts=True
    )
    return {
        int(keys[i]): np.unique(
            positions[sort_indices[starts[i] : starts[i] + counts[i]]]
        )
        for i in np.flatnonzero(counts > threshold)
    }
