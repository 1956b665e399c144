"""Parameters of the daily load, with the values of the standard run.

Every literal the load depends on (system code, book lists, cut-over
dates, codes) is a field here, so a run for another system or date is a
different ``LoadParams``, not different code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class LoadParams:
    system: str = "MAIN"
    provider: str = "DLAKE"
    excluded_provider: str = "HOLD"
    control_source: str = "SRC01"
    # batch preparation
    suspense_books: tuple[str, ...] = ("SUSP0001", "SUSP0002", "SUSP0003", "SUSP0004")
    voice_code: str = "VCE"
    product_id_width: int = 40
    # structured-book scope
    scope_roots: tuple[int, ...] = (71001, 71002, 71003)
    scope_level: int = 7
    excluded_book_prefix: str = "ZZ"
    structured_product_name: str = "Structured Notes"
    # product mapping
    exception_type: str = "PRODUCT OVERRIDE"
    default_product_id: int = 1
    # channel lookups
    excluded_channels: tuple[str, ...] = ("XDA", "XDB")
    fallback_voice_channel: str = "VCE"
    # pricing-rule labels
    listed_books: tuple[str, ...] = ("CRDHY001", "CRDHY002")
    labels: tuple[str, str, str] = ("ARM1", "ARM2", "ARM3")
    arm2_cutover: dt.date = dt.date(2024, 7, 1)
    arm3_cutover: dt.date = dt.date(2025, 1, 1)
    # output shaping
    risk_recode_cutover: dt.date = dt.date(2024, 1, 1)
    risk_recode_prefix: str = "RVW"
    cpty_entity_provider: str = "DLAKE"
    # identity rates
    identity_currencies: tuple[str, ...] = ("CAD", "USD")
    run_ts: dt.datetime = dt.datetime(2026, 1, 1)
    run_user: str = "loader"
    rate_producer: str = "WH"
    extra: dict = field(default_factory=dict)


DEFAULT_PARAMS = LoadParams()
