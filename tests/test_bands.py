"""Tests for band lookup by cut points and for the threshold ranking and joins built on it."""

from math import inf, nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapewise.functions.bands import Bands, compute_quantile_boundaries
from tapewise.operators.thresholds import NODE, with_tree_nodes
from tapewise.schemas import LONG, NUMBER, struct
from tests.brute_force import is_greater
from tests.compare import assert_same_rows, collect_rows
from tests.tables import create_df

NUMBERS = st.sampled_from([0.0, -0.0, 1.0, inf, -inf, nan]) | st.floats()


def assign_bands(spark, cuts, values, data_type=NUMBER, inclusive=True) -> list[int]:
    values_df = create_df(spark, struct(value=data_type), zip(values))
    return [
        band
        for _, band in collect_rows(
            Bands.of(cuts).with_band(values_df, "band", "value", inclusive=inclusive)
        )
    ]


@given(
    cuts=st.lists(NUMBERS, max_size=20),
    others=st.lists(NUMBERS),
    inclusive=st.booleans(),
)
def test_bands_match_numpy_searchsorted(spark, cuts, others, inclusive):
    expected = np.searchsorted(
        np.unique(cuts), cuts + others, "right" if inclusive else "left"
    )
    assert (
        assign_bands(spark, cuts, cuts + others, inclusive=inclusive)
        == expected.tolist()
    )


def test_compares_integers_without_precision_loss(spark):
    large_int = 2**62
    assert assign_bands(
        spark,
        [large_int, large_int + 1],
        [large_int - 1, large_int, large_int + 1, None],
        LONG,
    ) == [0, 1, 2, 0]


def test_handles_large_number_of_cut_points(spark):
    assert assign_bands(
        spark, range(0, 200_000, 2), [-1, 0, 77_777, 10**6], LONG
    ) == [0, 1, 38_889, 100_000]


@pytest.mark.parametrize(
    ("sample", "bands", "cuts"),
    [(range(8), 4, [2, 4, 6]), ([5, 5, 5], 3, [5]), ([1, 2], 1, []), ([], 4, [])],
)
def test_computes_quantile_boundaries(sample, bands, cuts):
    assert compute_quantile_boundaries(np.array(sample), bands) == cuts


@pytest.mark.parametrize("levels", [1, 8, 13])
def test_threshold_shares_exactly_one_tree_node_with_each_smaller_value(
    any_spark, levels
):
    thresholds = [0.0, nan, -inf, inf, *map(float, range(1, 10))][:levels] + [
        -0.0,
        None,
    ]
    values = [*thresholds, -1.0, 0.5, 4.5, 99.0]
    thresholds_df = create_df(
        any_spark, struct(holder=LONG, threshold=NUMBER), enumerate(thresholds)
    )
    probes_df = create_df(
        any_spark, struct(probe=LONG, value=NUMBER), enumerate(values)
    )
    thresholds_df, probes_df = with_tree_nodes(
        thresholds_df, "threshold", probes_df, "value"
    )
    expected = [
        (holder_id, probe_id)
        for holder_id, threshold in enumerate(thresholds)
        for probe_id, value in enumerate(values)
        if is_greater(threshold, value)
    ]
    assert_same_rows(
        thresholds_df.join(probes_df, NODE).select("holder", "probe"), expected
    )
