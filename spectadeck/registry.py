"""Registry of named queries: functions that take a Spark session and a dataset directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spectadeck.audits import queries as audits
from spectadeck.learning import queries as learning
from spectadeck.operators import queries as operators
from spectadeck.operators import steps
from spectadeck.plans import queries as plans
from spectadeck.reports import extracts
from spectadeck.reports import queries as reports
from spectadeck.streaming import queries as streaming

NamedQuery = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, NamedQuery]:
    return {
        name: function
        for module in (
            plans,
            operators,
            steps,
            audits,
            reports,
            extracts,
            streaming,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
