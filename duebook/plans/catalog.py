"""Look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duebook.plans import (
    bad_rates,
    corrections,
    estimates,
    forecasts,
    ingest,
    label_store,
    portfolio,
    quality,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    ingest,
    label_store,
    corrections,
    quality,
    bad_rates,
    portfolio,
    estimates,
    forecasts,
    streams,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
