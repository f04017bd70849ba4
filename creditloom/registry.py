"""Registry of runnable queries by name. Each takes a SparkSession and a source directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.allocation import queries as allocation
from creditloom.plans.dashboard import queries as dashboard
from creditloom.plans.history import queries as history
from creditloom.plans.ingest import queries as ingest
from creditloom.plans.models import queries as models
from creditloom.plans.portfolio import queries as portfolio
from creditloom.plans.quality import queries as quality
from creditloom.plans.warehouse import queries as warehouse
from creditloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        quality,
        warehouse,
        dashboard,
        history,
        portfolio,
        allocation,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
