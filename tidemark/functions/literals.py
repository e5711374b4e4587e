"""Column expression helpers: literals, conjunctions and let bindings."""

import functools
import json
import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a typed array literal, possibly empty, without making a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let_binding(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return functools.reduce(operator.and_, conditions)
