"""Table access and landing-schema conformance.

Tables are Parquet datasets named ``<name>.parquet`` under a data directory.
Reads are plain ``spark.read.parquet`` so Catalyst prunes columns and pushes
filters into the scan; nothing here materialises data.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerloom.functions.codes import code_eq

_D = DecimalType(20, 6)

#: The wide landing layout (provider ``DLAKE``); every staged batch has exactly these columns.
LANDING_SCHEMA = StructType(
    [
        StructField("rss_trade_sk", LongType()),
        StructField("src_trade_id", StringType()),
        StructField("src_system_cd", StringType()),
        StructField("src_provider", StringType()),
        StructField("error_cd", StringType()),
        StructField("src_last_update_dt", TimestampNTZType()),
        StructField("src_trade_dt", DateType()),
        StructField("extract_dt", TimestampNTZType()),
        StructField("src_book_id", StringType()),
        StructField("src_longnote_3", StringType()),
        StructField("src_risk_cd", StringType()),
        StructField("src_ccy_cd", StringType()),
        StructField("src_instrument_ccy", StringType()),
        StructField("src_e_trade_ind", StringType()),
        StructField("src_comment", StringType()),
        StructField("src_legal_entity", StringType()),
        StructField("src_cpty_legal_entity", StringType()),
        StructField("src_competitive_flag", StringType()),
        StructField("src_pre_num_dealers", IntegerType()),
        StructField("is_processed_trade", StringType()),
        StructField("message_id", StringType()),
        StructField("src_gtm_trade_id", StringType()),
        StructField("src_num_dealers", IntegerType()),
        StructField("src_trade_qty", _D),
        StructField("src_trade_price_amt", _D),
        StructField("src_revenue_grid_amt", _D),
        StructField("src_security_id", LongType()),
        StructField("src_client_id", LongType()),
        StructField("src_client_nm", StringType()),
        StructField("src_coverage_salesperson_id", LongType()),
        StructField("src_trade_status_cd", StringType()),
        StructField("src_trade_type", StringType()),
    ]
)

#: Columns the narrow feed landing lacks, with the value existing rows receive
#: when the column is added: the processed-trade flag defaults to 'N', the rest to NULL.
FEED_DEFAULTS: dict[str, object] = {
    "src_cpty_legal_entity": None,
    "src_competitive_flag": None,
    "src_pre_num_dealers": None,
    "is_processed_trade": "N",
    "message_id": None,
    "src_gtm_trade_id": None,
}

#: Landing table read for each provider code.
PROVIDER_TABLES: dict[str, str] = {"DLAKE": "lake_landing", "FEED": "feed_landing"}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_filtered(df: DataFrame, cols: list[str] | None = None, **codes: str) -> DataFrame:
    """Rows whose code columns equal the given run parameters (trailing blanks
    ignored), optionally projected to ``cols``.  Both reach the Parquet scan."""
    cond: Column | None = None
    for name, value in codes.items():
        c = code_eq(name, value)
        cond = c if cond is None else cond & c
    out = df if cond is None else df.where(cond)
    return out.select(*cols) if cols else out


class UnknownProviderError(ValueError):
    """The provider names no landing table: there is nothing to stage."""


class MissingColumnError(ValueError):
    """A landing column the load requires is absent and has no default."""


def select_source(provider: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    """The landing frame of ``provider``; an unknown provider is an error."""
    if provider not in sources:
        raise UnknownProviderError(f"unknown provider {provider!r}; expected one of {sorted(sources)}")
    return sources[provider]


def conform_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Align ``df`` to ``schema`` by name: existing columns are cast to the
    target type, missing ones with a default are added as typed literals, and
    a missing column without a default raises :class:`MissingColumnError`."""
    defaults = dict(defaults or {})
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in defaults]
    if missing:
        raise MissingColumnError(f"landing lacks required columns {missing}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def stage_landing(spark: SparkSession, data_dir: str, provider: str) -> DataFrame:
    """The landing batch of ``provider`` in the wide landing layout, unfiltered."""
    table = PROVIDER_TABLES.get(provider)
    if table is None:
        raise UnknownProviderError(f"unknown provider {provider!r}; expected one of {sorted(PROVIDER_TABLES)}")
    raw = read_table(spark, data_dir, table)
    return conform_schema(raw, LANDING_SCHEMA, FEED_DEFAULTS if provider != "DLAKE" else None)
