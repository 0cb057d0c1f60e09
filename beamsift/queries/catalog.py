"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from beamsift.queries import (
    evaluation,
    experiments,
    exploration,
    ingestion,
    lifecycle,
    preparation,
    selection,
    standings,
    streams,
    training,
    workflows,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    workflows,
    ingestion,
    lifecycle,
    preparation,
    exploration,
    training,
    experiments,
    evaluation,
    selection,
    standings,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
