"""Skew-tolerant helpers for per-group aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_group_aggregates(
    rows: DataFrame, groups: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join `rows` to an aggregate that has one row per `key`.

    A null-safe join does not reuse the aggregate's partitioning. Both sides get their own shuffle, which adaptive
    query execution requires in order to split a skewed key across tasks.
    """
    key_aliases = {name: f"group_{name}" for name in key}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_group_values(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row.

    Unlike a window function, this does not require a whole group in one partition. `rows` is read twice.
    """
    return join_group_aggregates(rows, rows.groupBy(*key).agg(*aggregates), key)


def in_groups_having(
    rows: DataFrame, key: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows whose group satisfies the aggregate `condition`. `rows` is read twice."""
    matching_groups = (
        rows.groupBy(*key).agg(condition.alias("holds")).filter("holds").select(*key)
    )
    return join_group_aggregates(rows, matching_groups, key, "left_semi")


def collect_groups(
    rows: DataFrame, key: str, aggregate: Column, max_groups: int
) -> dict:
    """Collect one aggregate per value of `key` into a dict, sorted by key with null last.

    Raises ValueError if the column has more than `max_groups` distinct values.
    """
    groups = rows.groupBy(key).agg(aggregate).take(max_groups + 1)
    if len(groups) > max_groups:
        raise ValueError(f"The column {key} has more than {max_groups} distinct values")
    return dict(sorted(groups, key=lambda group: (group[0] is None, group[0])))
