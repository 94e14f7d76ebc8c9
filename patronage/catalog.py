"""Registry of named queries across all packages, for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "cleaning",
    "quality",
    "segments",
    "cohorts",
    "campaigns",
    "baskets",
    "changes",
    "sketches",
    "models",
    "plans",
)

Query = Callable[..., DataFrame]


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return one package's queries by name. Each takes a session and the raw data directory."""
    module = import_module(f"patronage.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }


def writes_tables(query: Query) -> bool:
    """Return whether a query writes its own tables, as indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(query).parameters
