"""Facts with existing keys and monthly positions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerloom.plans import facts
from ledgerloom.plans.load import LoadStopped
from ledgerloom.sources.tables import read_table
from tests.compare import assert_same_bag
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(facts.trade_facts, facts.TRADE_FACTS_SQL), (facts.monthly_positions, facts.MONTHLY_POSITIONS_SQL)], ids=["facts", "positions"])
def test_matches_sql(spark, data_root, folder, job, sql):
    folder = os.path.join(data_root, folder)
    assert assert_same_bag(job(spark, folder), duck_for(folder), sql) > 0


def test_missing_unknown_member_stops_the_run(spark, sf_dir):
    tables = [read_table(spark, sf_dir, t) for t in ("security", "salesperson", "product", "fx_rate")]
    for i, code in enumerate((-25, -80, -50, -60)):
        with pytest.raises(LoadStopped) as stop:
            facts.unknown_members(*[t.limit(0) if i == j else t for j, t in enumerate(tables)])
        assert stop.value.code == code


def test_versions_at_the_turn_of_a_month(spark):
    """Made-up versions of one trade that start and end at midnight, overlap or never stand."""
    day = lambda m, d=1, h=0: dt.datetime(2025, m, d, h)
    rows = [(1, "MAIN", day(1), day(2), "A"), (1, "MAIN ", day(1, 20), day(4, 1, 1), "B"), (1, "MAIN", day(2, 5), day(2, 9), "C"), (1, "MAIN", None, None, "D"), (1, "MAIN", day(4), None, "E ")]
    table = spark.createDataFrame([(*r, 1, None, None) for r in rows], "rss_trade_id long, src_system_cd string, start_dt timestamp_ntz, end_dt timestamp_ntz, "
                                  "src_book_id string, rss_product_id long, src_trade_qty decimal(20,6), src_revenue_grid_amt decimal(20,6)")
    got = sorted((r["as_of_dt"].month, r["src_book_id"], r["n_trades"]) for r in facts.positions(table).collect())
    assert got == [(1, "A", 1), (2, "B", 1), (3, "B", 1), (4, "E", 1)]
    assert facts.positions(table.limit(0)).count() == 0
