"""Scalar expressions of the load: NULL defaults, strict concatenation,
width-limited casts, fixed-width timestamps, millisecond differences and the
audit stamps written on inserted rows.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The decimal type of every amount, quantity and rate in the warehouse.
AMOUNT_TYPE = "decimal(20,6)"

_EPOCH = _dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_default(*cols: Column | str) -> Column:
    """First non-NULL argument, as ``isnull(x, d)`` / ``coalesce(a, b, d)``."""
    return F.coalesce(*[_col(c) if not isinstance(c, (int, float)) else F.lit(c) for c in cols])


def concat_strict(*cols: Column | str) -> Column:
    """String ``a + b``: NULL when any part is NULL (unlike ``concat_ws``)."""
    return F.concat(*[_col(c) for c in cols])


def varchar(c: Column | str, width: int) -> Column:
    """``cast(c as varchar(width))``: the string form cut to ``width`` characters."""
    return F.substring(_col(c).cast("string"), 1, width)


def to_decimal(c: Column | str) -> Column:
    """Cast to the warehouse amount type ``decimal(20,6)``."""
    return _col(c).cast(AMOUNT_TYPE)


def fixed_width_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text (23 characters); sub-millisecond digits dropped."""
    text = _col(c).cast("timestamp_ntz").cast("string")  # no session time zone enters
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp.

    Computed on the wall clock, so no session time zone (and no daylight-saving
    jump) enters the result.
    """
    stamp = _col(c).cast("timestamp_ntz")
    minutes = F.datediff(stamp.cast("date"), F.lit(_EPOCH).cast("date")).cast("bigint") * 1440 + F.hour(stamp) * 60 + F.minute(stamp)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), stamp) * 1_000_000).cast("bigint")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Whole milliseconds of ``end`` minus whole milliseconds of ``start``.

    Each stamp is truncated to its millisecond (floor) before subtracting, so the
    result counts millisecond boundaries crossed, the way ``datediff(ms, a, b)``
    does.  NULL when either stamp is NULL.
    """
    thousand = F.lit(1000)
    return F.floor(epoch_micros(end) / thousand).cast("bigint") - F.floor(
        epoch_micros(start) / thousand
    ).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours, as a fraction."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(3_600_000_000.0)


def audit_columns(run_ts: _dt.datetime, user: str, job: str | None = None) -> dict[str, Column]:
    """Created / updated stamps for inserted rows, fixed once per run.

    The clock and user are arguments rather than ``current_timestamp()`` so a
    rerun writes identical rows.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    cols = {
        "src_last_update_dt": ts,
        "stg_created_by_uid": F.lit(user),
        "stg_creation_dt": ts,
        "stg_last_update_uid": F.lit(user),
        "stg_last_update_dt": ts,
    }
    if job is not None:
        cols["job_nm"] = F.lit(job)
    return cols
