"""Bucket values by sorted boundaries, using a binary search that runs in Spark's generated code.

Values are passed as SQL strings so that a large expression can be built in a single JVM call.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tapewise.functions.evaluation import evaluate_once


class Bands:
    """Band boundaries in Spark's ascending sort order, NaN last. ``n`` boundaries define bands 0 to ``n``.

    Boundaries have one or more numeric fields, passed as one array per field and compared lexicographically.
    All fields except the last must be integers.
    """

    def __init__(self, *fields: np.ndarray):
        self.fields = fields

    @classmethod
    def of(cls, boundaries: Iterable[float]) -> "Bands":
        """Create bands with one boundary per distinct value."""
        return cls(np.unique(list(boundaries)))

    def __len__(self) -> int:
        return len(self.fields[0])

    def with_band(
        self,
        df: DataFrame,
        output_column: str,
        *value_exprs: str,
        inclusive: bool = True,
    ) -> DataFrame:
        """Add the band index: the number of boundaries ``<`` the value, or ``<=`` if ``inclusive``.

        Nulls map to band 0. Each binary search step is a column that probes one level of the search tree.
        """
        key_columns = [f"_sought{i}" for i in range(len(value_exprs))]
        select_exprs = [
            f"{sql} AS {alias}" for sql, alias in zip(value_exprs, key_columns)
        ]
        index_sql = "0"
        for bit in reversed(range(len(self).bit_length())):
            level = Bands(
                *(field[2**bit - 1 :: 2 ** (bit + 1)] for field in self.fields)
            )
            predicate = level.passed_sql(index_sql, *key_columns, inclusive=inclusive)
            select_exprs.append(
                f"shiftleft({index_sql}, 1) | IF({predicate}, 1, 0) AS _passed{bit}"
            )
            index_sql = f"_passed{bit}"
        return df.selectExpr("*", *select_exprs).select(
            *df.columns, evaluate_once(expr(index_sql)).alias(output_column)
        )

    def passed_sql(
        self, index_sql: str, *value_exprs: str, inclusive: bool = True
    ) -> str:
        """Return SQL for ``boundary < value``, or ``<=`` if ``inclusive``. An out-of-range index yields null."""
        *leading_fields, last_field = (
            f"get({_array_sql(field)}, {index_sql})" for field in self.fields
        )
        predicate = f"{last_field} {'<=' if inclusive else '<'} {value_exprs[-1]}"
        for boundary_expr, value_expr in reversed(
            list(zip(leading_fields, value_exprs))
        ):
            predicate = f"{boundary_expr} + IF({predicate}, 0L, 1L) <= {value_expr}"
        return predicate


def compute_quantile_boundaries(sample: np.ndarray, num_bands: int) -> list[float]:
    """Return the distinct quantiles that split the sample into bands of roughly equal size."""
    indices = (
        [band * len(sample) // num_bands for band in range(1, num_bands)]
        if len(sample)
        else []
    )
    return np.unique(np.sort(sample)[indices]).tolist()


def _array_sql(values: np.ndarray) -> str:
    """Return SQL for a numeric array.

    One string literal parses much faster than many numeric literals, and the optimizer constant-folds it.
    """
    data_type = "BIGINT" if values.dtype.kind == "i" else "DOUBLE"
    return f"CAST(split('{','.join(map(repr, values.tolist()))}', ',') AS ARRAY<{data_type}>)"
