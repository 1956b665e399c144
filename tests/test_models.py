"""Product suggestions (held-out accuracy) and revenue outliers (planted rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerloom.plans import models
from ledgerloom.sources.tables import read_table


def test_product_model_beats_majority_on_held_out_trades(spark, sf_dir):
    acc, base = models.holdout_accuracy(spark, sf_dir, by="rss_trade_sk")
    assert acc > base


def test_suggestions_cover_every_unmapped_row(spark, sf_dir):
    out = models.predict_product_for_unmapped(spark, sf_dir)
    rows = models.mapped_rows(spark, sf_dir)
    assert out.count() == rows.where("NOT _mapped").count()
    assert out.where("suggested_product_id IS NULL").count() == 0


def _trades(spark, rows):
    """Made-up trades (id, book, quantity, revenue), all of one product."""
    t0 = dt.datetime(2025, 1, 1)
    batch = spark.createDataFrame(
        [(i, t0, book, Decimal(qty), None if amount is None else Decimal(amount)) for i, book, qty, amount in rows],
        "rss_trade_sk bigint, src_last_update_dt timestamp_ntz, src_book_id string, "
        "src_trade_qty decimal(20,6), src_revenue_grid_amt decimal(20,6)")
    history = spark.createDataFrame([(r[0], "MAIN", "Y", 7) for r in rows if r[1]],
                                    "rss_trade_id bigint, src_system_cd string, is_current_ind string, rss_product_id bigint")
    return batch, history


def test_planted_outliers_are_flagged(spark):
    rows = [(i, "BK1", 100, 10 + i % 3) for i in range(1, 21)] + [(99, "BK1", 150, 5000), (98, None, 100, None)]
    rows += [(i, "FLAT", 5000, 12) for i in range(100, 120)] + [(199, "FLAT", 5000, 900)]  # all equal but one
    rows += [(200, "TINY", 100, 11), (299, "TINY", 100, 7000)]  # too few peers in the book
    assert {r.rss_trade_sk for r in models.revenue_outliers(*_trades(spark, rows)).collect()} == {99, 199, 299}


def test_every_trade_with_revenue_is_judged(spark, sf_dir):
    batch, history = (read_table(spark, sf_dir, t) for t in ("lake_landing", "trade_history"))
    scored = models.revenue_scores(batch, history)
    assert scored.count() == scored.where("robust_z IS NOT NULL").count() == batch.where("src_revenue_grid_amt IS NOT NULL").count()
