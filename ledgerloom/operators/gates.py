"""Data gates: the load's stop and reject conditions as small aggregations.

A gate is computed by Spark over the whole table and returns rows of
``(gate, passed, code, ...)``; only that verdict is collected by the caller,
which decides whether the run goes on.  An aggregation always returns a row,
so an empty input gives a verdict instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq, trimmed


def _verdict(passed: Column, code: int) -> Column:
    return F.when(passed, F.lit(0)).otherwise(F.lit(code)).cast("int")


def gate_bool(df: DataFrame, agg_cond: Column, gate: str, code: int) -> DataFrame:
    """A scalar aggregate condition decides; NULL counts as false."""
    passed = F.coalesce(agg_cond, F.lit(False))
    return df.agg(passed.alias("passed")).select(
        F.lit(gate).alias("gate"), "passed", _verdict(F.col("passed"), code).alias("code")
    )


def gate_exists(df: DataFrame, cond: Column | None, gate: str, code: int, negate: bool = False) -> DataFrame:
    """Does any row match ``cond``?  Passes when one does (or, with ``negate``,
    when none does).  ``limit(1)`` lets Spark stop scanning at the first match."""
    src = df if cond is None else df.where(cond)
    found = src.limit(1).agg((F.count(F.lit(1)) > 0).alias("found"))
    passed = ~F.col("found") if negate else F.col("found")
    return found.select(F.lit(gate).alias("gate"), passed.alias("passed"), _verdict(passed, code).alias("code"))


def gate_row_count(df: DataFrame, gate: str, code: int) -> DataFrame:
    """Passes when ``df`` has at least one row; reports the row count."""
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    passed = F.col("row_count") > 0
    return counted.select(F.lit(gate).alias("gate"), "row_count", passed.alias("passed"), _verdict(passed, code).alias("code"))


def gate_first_match(df: DataFrame, arms: Sequence[tuple[str, Column]], catchall: str) -> DataFrame:
    """The first arm whose aggregate condition is true names the outcome, else
    the catch-all.  All arms are evaluated in one aggregation."""
    aggs = [F.coalesce(cond, F.lit(False)).alias(f"_arm{i}") for i, (_, cond) in enumerate(arms)]
    out = F.lit(catchall)
    for i, (name, _) in reversed(list(enumerate(arms))):
        out = F.when(F.col(f"_arm{i}"), F.lit(name)).otherwise(out)
    return df.agg(*aggs).select(out.alias("outcome"))


def gate_extract_ready(control: DataFrame, source: str | None = None) -> DataFrame:
    """Readiness of each source's latest extract.

    Per source (trailing blanks removed), in order: no ready ('Y') row stops
    with code 0; the highest extract id not being ready rejects with -10; more
    than one ready row rejects with -20; otherwise the load may go on with that
    extract.  ``extract_id`` is the highest id whatever its status.
    """
    src = control.select(
        trimmed("source_system_code").alias("source_system_code"),
        "extract_id",
        F.coalesce(code_eq("status", "Y"), F.lit(False)).alias("_ready"),
    )
    if source is not None:
        src = src.where(F.col("source_system_code") == F.lit(source.rstrip(" ")))
    per = src.groupBy("source_system_code").agg(
        F.count_if("_ready").alias("_n_ready"),
        F.max(F.struct("extract_id", "_ready")).alias("_last"),
    )
    return ready_verdict(per)


def ready_verdict(per: DataFrame) -> DataFrame:
    """Turn (source, _n_ready, _last{extract_id,_ready}) into the gate row."""
    n_ready, last_ready = F.col("_n_ready"), F.col("_last._ready")
    code = (
        F.when(n_ready == 0, F.lit(0))
        .when(~last_ready, F.lit(-10))
        .when(n_ready > 1, F.lit(-20))
        .otherwise(F.lit(0))
        .cast("int")
    )
    passed = (n_ready == 1) & last_ready
    return per.select(
        "source_system_code",
        F.lit("extract_ready").alias("gate"),
        passed.alias("passed"),
        code.alias("code"),
        F.col("_last.extract_id").cast("bigint").alias("extract_id"),
    )


@dataclass(frozen=True)
class MemberSpec:
    """One required dimension member: the smallest ``id_col`` of ``df`` rows
    meeting ``cond``; missing gives ``code``."""

    gate: str
    df: DataFrame
    id_col: str
    cond: Column
    code: int


def gate_required_members(specs: Sequence[MemberSpec]) -> DataFrame:
    """(gate, member_id, passed, code), one row per spec."""
    rows = None
    for s in specs:
        one = s.df.where(F.coalesce(s.cond, F.lit(False))).agg(F.min(s.id_col).cast("bigint").alias("member_id"))
        passed = F.col("member_id").isNotNull()
        one = one.select(F.lit(s.gate).alias("gate"), "member_id", passed.alias("passed"), _verdict(passed, s.code).alias("code"))
        rows = one if rows is None else rows.unionByName(one)
    return rows


def step_metrics(steps: Sequence[tuple[str, DataFrame, Column]]) -> DataFrame:
    """(step, rows_affected): rows of each frame meeting its change condition.

    Steps over the same frame are counted in one aggregation, so each frame is
    computed once; all steps appear, with 0 when nothing qualifies.
    """
    groups: list[tuple[DataFrame, list[tuple[str, Column]]]] = []
    for name, df, changed in steps:
        for frame, members in groups:
            if frame is df:
                members.append((name, changed))
                break
        else:
            groups.append((df, [(name, changed)]))
    rows = None
    for df, members in groups:
        counts = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).cast("bigint").alias(f"_s{i}")
                          for i, (_, c) in enumerate(members)])
        pairs = F.array(*[F.struct(F.lit(n).alias("step"), F.col(f"_s{i}").alias("rows_affected"))
                          for i, (n, _) in enumerate(members)])
        one = counts.select(F.inline(pairs))
        rows = one if rows is None else rows.unionByName(one)
    return rows
