"""Ready-to-run queries over a folder of stored tables.

Every public function in these modules takes a SparkSession and that folder and returns a DataFrame.
Queries that write tables also accept an ``output`` folder. If it is omitted, they write to scratch
space, which is kept for the lifetime of the application.

Where a query can be expressed in plain SQL, the ``NAME_SQL`` constant below the function holds a
straightforward reference implementation in DuckDB's dialect, and the tests compare the results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratinglab.queries import (
    evaluation,
    features,
    graph,
    loading,
    models,
    movies,
    quality,
    relational,
    sketches,
    splits,
    streams,
    tuning,
    users,
)

_MODULES = (
    loading,
    quality,
    relational,
    features,
    users,
    movies,
    sketches,
    graph,
    splits,
    models,
    evaluation,
    tuning,
    streams,
)


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
