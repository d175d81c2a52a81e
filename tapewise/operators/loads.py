"""Split a recorded table into consecutive incremental loads for replay."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapewise.functions.bands import compute_quantile_boundaries
from tapewise.session import REPLAY_LOAD_ROWS

MIN_LOADS = 2
SAMPLE_ROWS_PER_LOAD = 200


def rows_per_load(df: DataFrame) -> int:
    """Return the target number of rows per load."""
    return max(1, min(REPLAY_LOAD_ROWS.get(df.sparkSession), df.count() // MIN_LOADS))


def load_boundaries(df: DataFrame, column: str) -> list[int]:
    """Return the lower bound on the integer ``column`` for each load after the first."""
    load_size = rows_per_load(df)
    samples_per_load = min(load_size, SAMPLE_ROWS_PER_LOAD)
    sample = (
        df.select(column)
        .sample(fraction=samples_per_load / load_size, seed=0)
        .toArrow()[column]
        .to_numpy()
    )
    return compute_quantile_boundaries(
        sample, max(MIN_LOADS, round(len(sample) / samples_per_load))
    )


def split_into_loads(df: DataFrame, column: str) -> list[DataFrame]:
    """Split ``df`` into loads by ascending ranges of a non-null integer column."""
    lower_bounds = [
        lit(True),
        *(col(column) >= start for start in load_boundaries(df, column)),
        lit(False),
    ]
    return [
        df.filter(current_bound & ~next_bound)
        for current_bound, next_bound in pairwise(lower_bounds)
    ]
