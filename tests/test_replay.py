"""Several days replayed at once give the history that loading day after day gives."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.plans import replay
from ledgerloom.plans.history import HISTORY_COLUMNS, updated_history
from tests.compare import assert_same_bag, spark_rows

T0 = dt.datetime(2025, 3, 1)


def test_equals_loading_day_after_day(spark):
    rng = random.Random(11)  # made-up trades, whose versions also arrive late and repeatedly
    hour = lambda n: T0 + dt.timedelta(hours=n)
    rows = [("0", "MAIN", rng.choice([None, "P", "P", "HOLD"]), rng.randrange(12), hour(rng.randrange(90)), hour(24 * day + rng.randrange(24)),
             rng.choice("AB"), rng.randrange(3)) for day in range(4) for _ in range(40)]
    batch = spark.createDataFrame(rows, "error_cd string, src_system_cd string, src_provider string, rss_trade_sk bigint, "
                                  "src_last_update_dt timestamp_ntz, extract_dt timestamp_ntz, src_book_id string, rss_product_id bigint")
    batch = batch.withColumns({"src_trade_dt": F.lit(T0.date()), "src_trade_qty": F.lit(Decimal(5)).cast("decimal(20,6)"),
                               "src_revenue_grid_amt": F.lit(None).cast("decimal(20,6)")})
    old = [(t, s, hour(a), b and hour(b), "Y" if b is None else "N") for t in range(15) for s in ("MAIN", "ALT") for a, b in ((-50, 40), (40, None))]
    old += [(3, "MAIN", None, None, "Y")] * 2
    history = spark.createDataFrame(old, "rss_trade_id bigint, src_system_cd string, start_dt timestamp_ntz, end_dt timestamp_ntz, is_current_ind string")
    history = history.withColumns({"src_trade_dt": F.lit(T0.date()), "src_book_id": F.lit("A"), "rss_product_id": F.lit(1).cast("bigint"),
                                   "src_trade_qty": F.lit(1).cast("decimal(20,6)"), "src_revenue_grid_amt": F.lit(1).cast("decimal(20,6)")})
    step = history.select(*HISTORY_COLUMNS)
    layout = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in step.schema)
    for day in range(4):
        one = batch.where(F.to_date("extract_dt") == F.lit((T0 + dt.timedelta(days=day)).date()))
        step = spark.createDataFrame(updated_history(step, one, one).collect(), layout)
    once = replay.replayed_history(history, batch, batch)
    order = lambda df: sorted(spark_rows(df), key=repr)
    assert order(once) == order(step)
    assert order(replay.replayed_history(once, batch, batch)) == order(once)


def test_tables(spark, sf_dir, duck):
    assert assert_same_bag(replay.replay_daily_loads(spark, sf_dir), duck, replay.REPLAY_DAILY_LOADS_SQL) > 0
