"""Grid jobs against independently shaped SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.operators.hierarchy import expand_rules, inherit_rules
from ledgerloom.plans import grids, products
from tests.compare import assert_same_bag

CASES = [
    (grids.inherit_adjustment_grid, grids.INHERIT_ADJUSTMENT_GRID_SQL),
    (grids.inherit_adjustment_grid_pre_repricing, grids.INHERIT_ADJUSTMENT_GRID_PRE_REPRICING_SQL),
    (grids.expand_risk_grid, grids.EXPAND_RISK_GRID_SQL),
    (grids.expand_risk_ccy_grid, grids.EXPAND_RISK_CCY_GRID_SQL),
    (grids.expand_risk_ccy_pre_repricing_grid, grids.EXPAND_RISK_CCY_PRE_REPRICING_GRID_SQL),
    (grids.expand_risk_ccy_channel_grid, grids.EXPAND_RISK_CCY_CHANNEL_GRID_SQL),
    (grids.build_sales_grids, grids.BUILD_SALES_GRIDS_SQL),
    (grids.grid_rule_conflicts, grids.GRID_RULE_CONFLICTS_SQL),
    (grids.orphan_grid_rules, grids.ORPHAN_GRID_RULES_SQL),
    (products.product_descendant_pairs, products.PRODUCT_DESCENDANT_PAIRS_SQL),
    (products.product_subtree_sizes, products.PRODUCT_SUBTREE_SIZES_SQL),
    (products.product_parent_edges, products.PRODUCT_PARENT_EDGES_SQL),
    (products.product_hierarchy_check, products.PRODUCT_HIERARCHY_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert assert_same_bag(query(spark, sf_dir), duck, sql) > 0


PRODUCT_COLS = ("rss_product_id bigint, product_nm string, product_hierarchy_depth int, rss_product_lvl1_id bigint, "
                "rss_product_lvl2_id bigint, rss_product_lvl3_id bigint, rss_product_lvl4_id bigint, rss_product_lvl5_id bigint")
RULE_COLS = "rss_product_id bigint, with_children string, cc_code string, start_dt date, end_dt date, multiplier decimal(20,6)"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2025, 1, 1), dt.date(2024, 6, 1)


def _tree(spark):
    # root 1 -> 10 -> 100 (leaf, depth 3); node 100 lists itself at level 3 and again at level 4
    return spark.createDataFrame(
        [(1, "root", 1, 1, None, None, None, None), (10, "mid", 2, 1, 10, None, None, None),
         (100, "leaf", 3, 1, 10, 100, 100, None), (11, "other", 2, 1, 11, None, None, None)],
        PRODUCT_COLS,
    )


def test_deepest_rule_wins_and_ties_survive(spark):
    rules = spark.createDataFrame(
        [(1, "Y", "FI", D1, D2, Decimal("1.1")), (10, "Y", "FI", D1, D2, Decimal("2.2")),
         (10, "Y", "FI", D1, D2, Decimal("2.3"))],
        RULE_COLS,
    )
    out = inherit_rules(rules, _tree(spark), ["cc_code", "start_dt", "end_dt"]).collect()
    by_product = {}
    for r in out:
        by_product.setdefault(r.rss_product_id, []).append(r.multiplier)
    assert sorted(by_product[100]) == [Decimal("2.2"), Decimal("2.3")]
    assert by_product[11] == [Decimal("1.1")]
    assert by_product[1] == [Decimal("1.1")]


def test_direct_rule_suppresses_only_equal_dates(spark):
    rules = spark.createDataFrame(
        [(1, "Y", "FI", D1, D2, Decimal("1.1")), (11, "N", "FI", D1, D2, Decimal("9")),
         (10, "N", "FI", D3, D2, Decimal("8")), (1, "Y", None, D1, D2, Decimal("5")), (11, "N", None, D1, D2, Decimal("6"))],
        RULE_COLS,
    )
    rows = {(r.rss_product_id, r.cc_code, r.start_dt, r.multiplier) for r in
            inherit_rules(rules, _tree(spark), ["cc_code", "start_dt", "end_dt"]).collect()}
    assert (11, "FI", D1, Decimal("1.1")) not in rows
    assert (11, "FI", D1, Decimal("9")) in rows
    assert (10, "FI", D1, Decimal("1.1")) in rows  # overlapping but unequal direct dates do not suppress
    assert (11, None, D1, Decimal("6")) in rows  # direct rule with NULL code kept
    assert all(r[3] != Decimal("5") for r in rows)  # inherited rule with NULL code dropped


def test_expand_counts_repeated_level_once_and_keeps_conflicts(spark):
    rules = spark.createDataFrame(
        [(100, "Y", "A", D1, D2, Decimal("1")), (100, "Y", "A", D1, D2, Decimal("2")), (100, "Y", "A", D1, D2, Decimal("1"))],
        RULE_COLS,
    )
    out = expand_rules(rules, _tree(spark), ["cc_code", "start_dt", "end_dt"]).collect()
    assert sorted(r.multiplier for r in out) == [Decimal("1"), Decimal("2")]
    assert {r.rss_product_id for r in out} == {100}
