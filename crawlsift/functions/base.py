"""Shared helpers for column functions."""

import functools
import string
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.utils import get_active_spark_context


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a column function to also accept column names, caching the expression when all arguments are names.

    Building each node of an expression takes a Py4J call. The larger expressions here need hundreds of calls, which a
    streaming job would otherwise repeat for every micro-batch.
    """
    cache_by_context: WeakKeyDictionary = WeakKeyDictionary()

    def build_expression(columns: tuple[Column | str, ...]) -> Column:
        return build(
            *(
                F.col(column) if isinstance(column, str) else column
                for column in columns
            )
        )

    @functools.wraps(build)
    def wrapper(*columns: Column | str) -> Column:
        if not all(isinstance(column, str) for column in columns):
            return build_expression(columns)
        cache = cache_by_context.setdefault(get_active_spark_context(), {})
        if columns not in cache:
            cache[columns] = build_expression(columns)
        return cache[columns]

    return wrapper


@column_function
def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Protocol names are ASCII, and Unicode case folding would merge distinct names."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match of `pattern`, or null (not '') if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it in each branch that uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(column: Column | str) -> Column:
    """Sum a column, ignoring nulls. Return 0 if the input is empty or all null."""
    return F.coalesce(F.sum(column), F.lit(0))
