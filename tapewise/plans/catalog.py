"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tapewise.plans import (
    accounts,
    customers,
    feed,
    models,
    signals,
    streams,
    trade_log,
    trading,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in (
        signals,
        feed,
        trading,
        accounts,
        trade_log,
        customers,
        streams,
        models,
    )
    for name, query in discover_queries(module).items()
}
