"""Registry of queries that require only a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import queries as analytics
from playtally.enrichment import queries as enrichment
from playtally.learning import queries as learning
from playtally.models import queries as models
from playtally.plans import queries as plans
from playtally.quality import queries as quality
from playtally.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

# Register every public function defined in each package's `queries` module.
QUERIES: dict[str, Query] = {
    name: func
    for module in (models, quality, analytics, enrichment, learning, plans, streaming)
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}


def writes_tables(query: Query) -> bool:
    """Return whether the query writes its own tables, as indicated by an `out_dir` parameter."""
    return "out_dir" in inspect.signature(query).parameters


def summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).partition("\n")[0]
