"""Set-based table changes and row selections.

Tables are immutable DataFrames, so an ``UPDATE`` returns a new frame with the
same rows and changed columns, a ``DELETE`` returns the rows that remain, and an
``INSERT`` is a union.  Predicates follow SQL's three-valued logic: a NULL
condition neither deletes nor updates a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows for which ``cond`` is not true (NULL keeps the row)."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, sets: Mapping[str, Column], cond: Column | None = None) -> DataFrame:
    """Set columns on the rows where ``cond`` is true, or on all rows.

    Every right-hand side is evaluated against the old row, as in one SQL
    ``UPDATE`` statement; the row count never changes.
    """
    if cond is None:
        return df.withColumns(dict(sets))
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT ... SELECT``: bag union by column name, duplicates kept."""
    return target.unionByName(rows)


def insert_if_absent(df: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``rows`` whose key is not yet in ``df``."""
    return df.unionByName(rows.join(df.select(*keys).distinct(), list(keys), "left_anti"))


def empty_like(df: DataFrame) -> DataFrame:
    """A zero-row frame with the schema of ``df`` (``SELECT TOP 0``)."""
    return df.limit(0)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL ``UNION``: duplicates removed within and across both inputs."""
    return a.unionByName(b).distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows holding their group's greatest ``order`` value; ties all survive.

    Rows with a NULL key or order value never qualify.  The maximum is a
    partial (map-side) aggregation and the rows are kept by a semi join back
    on ``keys + [order]``, so a key holding a large share of the rows is spread
    by adaptive skew handling instead of landing in one window partition.
    """
    keys = list(keys)
    valid = df.where(F.col(order).isNotNull())
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    top = valid.groupBy(*keys).agg(F.max(order).alias(order))
    return valid.join(top, keys + [order], "left_semi")


def pick_one(df: DataFrame, col: str, cond: Column | None = None) -> DataFrame:
    """One-row frame with the smallest ``col`` among rows meeting ``cond``
    (``TOP 1`` / variable assignment, made deterministic); NULL when none."""
    src = df if cond is None else df.where(cond)
    return src.agg(F.min(col).alias(col))


def count_where(df: DataFrame, cond: Column | None = None, name: str = "n") -> DataFrame:
    """Global ``COUNT(*)`` of matching rows as a one-row frame (0 on empty input)."""
    c = F.count(F.lit(1)) if cond is None else F.count_if(F.coalesce(cond, F.lit(False)))
    return df.agg(c.alias(name))


def scalar_extreme(df: DataFrame, col: str, fn: str = "max", cond: Column | None = None) -> DataFrame:
    """Global ``MAX``/``MIN`` of ``col`` over matching rows; NULL on empty input."""
    src = df if cond is None else df.where(cond)
    agg = F.max(col) if fn == "max" else F.min(col)
    return src.agg(agg.alias(col))


def group_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Grouped ``MAX``."""
    return df.groupBy(*keys).agg(F.max(col).alias(col))


def distinct_rows(df: DataFrame, cols: Sequence[Column | str]) -> DataFrame:
    """``SELECT DISTINCT cols``."""
    return df.select(*cols).distinct()
