"""Ordered, stateful scans per group, for recurrences that window functions cannot express."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    scan_fn: Callable[[Batches], Batches],
    schema: StructType,
) -> DataFrame:
    """Call ``scan_fn`` once per group of non-null ``keys``, with rows sorted by ``order_by``, nulls first.

    Spark handles the sort and can spill to disk. Each group is streamed as Arrow batches, so it never
    has to fit in memory.
    """

    def scan_partition(batches: Batches) -> Batches:
        for _, group in groupby(
            _split_batches_by_key(batches, keys), key=itemgetter(0)
        ):
            yield from scan_fn(batch for _, batch in group)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, order_by)
        .mapInArrow(scan_partition, schema)
    )


def _split_batches_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    for batch in batches:
        key_changed = reduce(
            pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
        )
        group_starts = [
            0,
            *(index + 1 for index in pc.indices_nonzero(key_changed).to_pylist()),
        ]
        for start, end in pairwise([*group_starts, len(batch)]):
            yield [batch[key][start].as_py() for key in keys], batch[start:end]
