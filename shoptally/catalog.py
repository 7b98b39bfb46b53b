"""Discovery and argument parsing for queries that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from types import ModuleType

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "shoptally.jobs",
    "shoptally.plans",
    "shoptally.streaming",
    "shoptally.models",
)

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all public functions that take ``(spark, data_dir)`` and return a DataFrame, in module order."""
    queries = {}
    for package in map(importlib.import_module, QUERY_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(importlib.import_module(module_info.name))
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in the module, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_query(member)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def get_query_summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def writes_tables(query: Query) -> bool:
    """Return whether the query writes its own tables under an ``output`` directory."""
    return "output" in inspect.signature(query).parameters


def get_query_parameters(query: Query) -> dict[str, inspect.Parameter]:
    """Return the query's configurable parameters, such as a ranking size or a model cutoff."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter
        for parameter in parameters
        if parameter.annotation in _PARSERS
    }


def parse_arguments(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments for the query."""
    parameters = get_query_parameters(query)
    arguments = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{query.__name__} has no parameter {name}; it has: {', '.join(parameters) or 'none'}"
            )
        arguments[name] = _PARSERS[parameters[name].annotation](text)
    return arguments


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _duration(text: str) -> timedelta:
    units = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
    if text[-1:] not in units:
        raise ValueError(f"{text!r} is no duration such as 90s, 30m, 12h or 7d")
    return timedelta(**{units[text[-1]]: float(text[:-1])})


_PARSERS = {
    int: int,
    float: float,
    Fraction: Fraction,
    date: date.fromisoformat,
    datetime: _instant,
    timedelta: _duration,
}
