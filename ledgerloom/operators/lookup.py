"""Lookups that update a fact frame from a reference frame without changing
its row count.

A SQL ``UPDATE ... FROM ... JOIN`` with several matching lookup rows updates
once from an arbitrary match.  Here the lookup is first reduced to one row per
key (the smallest value), so a join can never fan fact rows out, and the
choice is deterministic.  A reduced lookup of proven small size is broadcast.  A larger one is
joined on its key with dominant keys set apart (:mod:`ledgerloom.operators.skew`), so
that no task gets all rows of one book.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.relational import update_where
from ledgerloom.operators.skew import join_skewed

#: Largest lookup (in rows) that :func:`bounded_broadcast` will broadcast.
BROADCAST_MAX_ROWS = 1_000_000
#: Planner size estimate (bytes) under which a lookup is broadcast without counting.
BROADCAST_MAX_ESTIMATE = 8 * 1024 * 1024
#: Sizes of calendar blocks (1, 2, 4, ... days) that together span all dates.
CALENDAR_SIZES = 22


def _estimated_bytes(df: DataFrame) -> int | None:
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # the estimate is an optimisation only
        return None


def bounded_broadcast(
    lookup: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    bound_by: DataFrame | None = None,
    rows_per_source_row: int = 1,
) -> DataFrame:
    """``lookup`` with a broadcast hint when its size is proven small.

    The proof is, in order: the optimizer's size estimate of the lookup (the
    check Spark's own broadcast rule uses; without column statistics an upper
    bound, since filters and aggregations never grow it); else, when
    ``bound_by`` is the table the lookup is derived from and each of its rows
    yields at most ``rows_per_source_row`` lookup rows, that table's estimate
    times the factor (joins of derived frames inflate the lookup's own
    estimate, the source's stays exact), then a count of that table (one scan
    stage, cheaper than computing the lookup); else a count of the lookup.  Counts
    send one row per task.  A lookup that may be larger is returned
    unhinted and Spark plans a shuffled join for it.
    """
    est = _estimated_bytes(lookup)
    if est is not None and est <= BROADCAST_MAX_ESTIMATE:
        return F.broadcast(lookup)
    if bound_by is not None:
        factor = max(rows_per_source_row, 1)
        src_est = _estimated_bytes(bound_by)
        if src_est is not None and src_est * factor <= BROADCAST_MAX_ESTIMATE:
            return F.broadcast(lookup)
        limit = max_rows // factor
        if bound_by.count() <= limit:
            return F.broadcast(lookup)
    n = lookup.count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def join_lookup(
    df: DataFrame, keys: Sequence[Column], lookup: DataFrame, right_keys: Sequence[str], bound_by: DataFrame | None = None,
) -> DataFrame:
    """``df`` with the other columns of ``lookup``, which has one row for each key (NULL
    where there is none).  ``bound_by`` is as in :func:`bounded_broadcast`."""
    small = bounded_broadcast(lookup, bound_by=bound_by)
    if small is lookup:
        return join_skewed(df, keys, lookup, right_keys)
    match = F.lit(True)
    for key, name in zip(keys, right_keys):
        match = match & (key == F.col(name))
    return df.join(small, match, "left").drop(*right_keys)


def flag_membership(
    df: DataFrame, members: DataFrame, left_key: Column, right_key: str, out: str, bound_by: DataFrame | None = None
) -> DataFrame:
    """Add boolean ``out``: the row's key occurs in ``members[right_key]``.

    ``alias.key IS NOT NULL`` after a left join, with the members made distinct
    first so rows are never repeated.  A NULL key is never a member.
    """
    m = members.select(F.col(right_key).alias("_member_key")).where(F.col("_member_key").isNotNull()).distinct()
    joined = join_lookup(df, [left_key], m.withColumn("_is_member", F.lit(True)), ["_member_key"], bound_by or members)
    return joined.withColumn(out, F.coalesce("_is_member", F.lit(False))).drop("_is_member")


def update_where_in(
    df: DataFrame,
    left_key: Column,
    members: DataFrame,
    right_key: str,
    sets: Mapping[str, Column],
    cond: Column | None = None,
) -> DataFrame:
    """``UPDATE df SET ... WHERE key IN (SELECT key FROM members)``."""
    flagged = flag_membership(df, members, left_key, right_key, "_in_members")
    hit = F.col("_in_members") if cond is None else F.col("_in_members") & cond
    return update_where(flagged, sets, hit).drop("_in_members")


def reduce_lookup(lookup: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the lookup row with the smallest ``values`` (in order),
    taken whole so all values come from the same row."""
    packed = F.min(F.struct(*[F.col(v) for v in values])).alias("_best")
    out = lookup.groupBy(*keys).agg(packed, F.count(F.lit(1)).alias("_n_lookup"))
    return out.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values], "_n_lookup")


def update_from_lookup(
    df: DataFrame,
    left_keys: Sequence[Column],
    lookup: DataFrame,
    right_keys: Sequence[str],
    values: Sequence[str],
    sets: Mapping[str, Column],
    cond: Column | None = None,
    matched: str | None = None,
) -> DataFrame:
    """``UPDATE df SET ... FROM df JOIN lookup ON keys [AND cond]``.

    ``sets`` may refer to the lookup ``values`` by name.  Unmatched rows keep
    their values; ``matched`` optionally keeps a boolean of the join match.
    """
    red = reduce_lookup(lookup, right_keys, values)
    renamed = red.select(
        *[F.col(k).alias(f"_lk_{k}") for k in right_keys],
        *[F.col(v).alias(f"_lv_{v}") for v in values],
    ).withColumn("_lk_hit", F.lit(True))
    joined = join_lookup(df, left_keys, renamed, [f"_lk_{k}" for k in right_keys], lookup)
    hit = F.coalesce(F.col("_lk_hit"), F.lit(False))
    if cond is not None:
        hit = hit & F.coalesce(cond, F.lit(False))
    resolved = {
        c: F.when(hit, _substitute(v, values)).otherwise(F.col(c)) for c, v in sets.items()
    }
    out = joined.withColumns(resolved)
    if matched:
        out = out.withColumn(matched, hit)
    return out.drop(*[f"_lv_{v}" for v in values], "_lk_hit")


def _substitute(value: Column | str, values: Sequence[str]) -> Column:
    if isinstance(value, str) and value in values:
        return F.col(f"_lv_{value}")
    return value if isinstance(value, Column) else F.lit(value)


def effective_segments(
    lookup: DataFrame, key: str, start: str, end: str, value: str, out: str, count_out: str | None = None
) -> DataFrame:
    """Cut each key's validity intervals ``[start, end)`` into disjoint segments.

    Every boundary of a key starts a segment; each segment carries the smallest
    ``value`` (and the number) of the lookup rows covering it, so a day falls in
    at most one segment.  Rows with a NULL bound or an empty interval cover
    nothing.  ``start`` and ``end`` are dates.

    Intervals are not compared with segments one by one.  Each interval is cut
    into calendar blocks of 1, 2, 4, ... days, at most two of a size, and each
    segment looks up the one block of every size that holds its first day.  The
    work grows with the number of intervals, not its square.
    """
    valid = lookup.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) < F.col(end))).select(
        F.col(key).alias("_sk"), F.col(start).alias("_ss"), F.col(end).alias("_se"), F.col(value).alias("_sv")
    )
    sizes = F.explode(F.sequence(F.lit(0), F.lit(CALENDAR_SIZES - 1))).alias("_size")
    lo = F.expr("shiftright(unix_date(_ss) + shiftleft(1, _size) - 1, _size)")
    hi = F.expr("shiftright(unix_date(_se), _size)")
    blocks = (
        valid.select("*", sizes).select("_sk", "_size", "_sv", lo.alias("_lo"), hi.alias("_hi"))
        .where(F.col("_lo") < F.col("_hi"))
        .select("_sk", "_size", "_sv", F.explode(F.array_compact(F.array(
            F.when(F.col("_lo") % 2 != 0, F.col("_lo")), F.when(F.col("_hi") % 2 != 0, F.col("_hi") - 1)
        ))).alias("_block"))
        .groupBy("_sk", "_size", "_block").agg(F.min("_sv").alias("_sv"), F.count(F.lit(1)).alias("_n"))
    )
    bounds = valid.select("_sk", F.explode(F.array("_ss", "_se")).alias("_b")).distinct()
    nxt = Window.partitionBy("_sk").orderBy("_b")
    segs = bounds.withColumn("_b_end", F.lead("_b").over(nxt)).where(F.col("_b_end").isNotNull())
    probes = segs.select("*", sizes).withColumn("_block", F.expr("shiftright(unix_date(_b), _size)"))
    aggs = [F.min("_sv").alias(out)]
    if count_out:
        aggs.append(F.sum("_n").alias(count_out))
    return probes.join(blocks, ["_sk", "_size", "_block"]).groupBy("_sk", "_b", "_b_end").agg(*aggs).select(
        F.col("_sk").alias("_seg_key"), F.col("_b").alias("_seg_start"), F.col("_b_end").alias("_seg_end"),
        out, *([count_out] if count_out else []),
    )


def lookup_effective(
    df: DataFrame,
    left_key: Column,
    at: str,
    lookup: DataFrame,
    right_key: str,
    start: str,
    end: str,
    value: str,
    out: str,
    count_out: str | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Add ``out``: the smallest ``value`` of lookup rows with the same key that
    are valid at ``at`` (``start <= at < end``; a NULL bound matches nothing),
    and optionally ``count_out``, the number of such rows (NULL when none).

    The lookup is first cut into disjoint segments per key, so the join to
    ``df`` (an equi key with a range residual) matches at most one segment per
    row: no fan-out, no aggregation over ``df`` and no second pass over it.
    Segments are bounded by the lookup's size, so a reference lookup is
    broadcast and ``df`` is not shuffled.  Without ``broadcast`` Spark chooses the
    join, for lookups that grow with ``df`` or when several are held at once.
    """
    segs = effective_segments(lookup, right_key, start, end, value, out, count_out)
    if broadcast:  # each lookup row opens at most two segments
        segs = bounded_broadcast(segs, bound_by=lookup, rows_per_source_row=2)
    cond = (left_key == F.col("_seg_key")) & (F.col("_seg_start") <= F.col(at)) & (F.col(at) < F.col("_seg_end"))
    return df.join(segs, cond, "left").drop("_seg_key", "_seg_start", "_seg_end")


def match_wildcard(
    df: DataFrame,
    key: Column,
    flag: Column,
    lookup: DataFrame,
    lookup_key: Column,
    lookup_flag: Column,
    out: str,
) -> DataFrame:
    """Add boolean ``out``: some lookup row has the row's key and either the
    row's flag or a NULL flag (NULL on the lookup side is a wildcard; a NULL
    row flag matches only wildcards).  A NULL key never matches.

    The lookup is folded to one row per key, (flags, has_wildcard), so the join
    cannot fan out.
    """
    per_key = lookup.select(lookup_key.alias("_wk"), lookup_flag.alias("_wf")).groupBy("_wk").agg(
        F.collect_set("_wf").alias("_wflags"), F.bool_or(F.col("_wf").isNull()).alias("_wany")
    )
    joined = df.join(per_key, key == F.col("_wk"), "left")
    hit = F.coalesce(F.col("_wany"), F.lit(False)) | F.coalesce(F.array_contains("_wflags", flag), F.lit(False))
    return joined.withColumn(out, F.col("_wk").isNotNull() & hit).drop("_wk", "_wflags", "_wany")
