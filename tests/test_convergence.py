"""Tests that models warn when they reach the iteration limit without converging."""

from unittest.mock import patch

import pytest

from tapewise.models import kmeans, logistic
from tapewise.models.convergence import ConvergenceError


def test_fit_warns_when_iteration_limit_is_reached(spark):
    points_df = spark.range(40).selectExpr(
        "id % 7 / 2 AS x", "id % 5 / 2 AS y", "id % 7 > 2 AS rose"
    )
    with patch.object(kmeans, "MAX_STEPS", 1), pytest.warns(
        ConvergenceError, match="k-means"
    ):
        kmeans.with_clusters(points_df, 3)
    with patch.object(logistic, "MAX_ITERATIONS", 1), pytest.warns(
        ConvergenceError, match="rose"
    ):
        logistic.fit(points_df, ["x", "y"], "rose", penalty=0.001)
