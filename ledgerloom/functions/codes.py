"""Comparison of code columns.

Codes in the warehouse are case-sensitive strings whose trailing blanks carry no
meaning: ``'MAIN '`` is the system ``'MAIN'`` but ``'main'`` is not.  Spark's
default collation compares blanks, so every code comparison goes through these
helpers, which trim the right-hand blanks of both sides.

``code_eq`` also adds a ``startswith`` conjunct.  It is implied by the trimmed
equality, but unlike ``rtrim(c) = v`` it is pushed into the Parquet reader
(``PushedFilters: StringStartsWith``), so row groups that cannot match are
skipped at the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The code with its trailing blanks removed."""
    return F.rtrim(_col(c))


def code_eq(c: Column | str, value: str) -> Column:
    """``c`` equals the code ``value``, ignoring trailing blanks; NULL when ``c`` is NULL."""
    value = value.rstrip(" ")
    c = _col(c)
    if value == "":
        return trimmed(c) == F.lit("")
    return c.startswith(value) & (trimmed(c) == F.lit(value))


def code_in(c: Column | str, values: Iterable[str]) -> Column:
    """``c`` is one of the codes ``values``, ignoring trailing blanks."""
    return trimmed(c).isin([v.rstrip(" ") for v in values])


def code_ne_or_null(c: Column | str, value: str) -> Column:
    """True when ``c`` is NULL or a code other than ``value`` (never NULL itself)."""
    return F.coalesce(trimmed(c) != F.lit(value.rstrip(" ")), F.lit(True))


def same_code(a: Column | str, b: Column | str) -> Column:
    """Two code columns are equal, ignoring trailing blanks on both sides."""
    return trimmed(a) == trimmed(b)
