"""Column expressions shared by the load's steps."""

from ledgerloom.functions.codes import code_eq, code_in, code_ne_or_null, same_code, trimmed
from ledgerloom.functions.scalars import (
    audit_columns,
    concat_strict,
    epoch_micros,
    fixed_width_timestamp,
    millis_between,
    null_default,
    to_decimal,
    varchar,
)

__all__ = [
    "audit_columns",
    "code_eq",
    "code_in",
    "code_ne_or_null",
    "concat_strict",
    "epoch_micros",
    "fixed_width_timestamp",
    "millis_between",
    "null_default",
    "same_code",
    "to_decimal",
    "trimmed",
    "varchar",
]
