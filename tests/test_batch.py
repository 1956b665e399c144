"""Batch pipeline and organisation scope against reference SQL."""

from __future__ import annotations

import pytest

from ledgerloom.plans import batch, channels, org
from tests.compare import assert_same_bag

CASES = [
    (org.scope_books_by_org, org.SCOPE_BOOKS_BY_ORG_SQL),
    (org.book_scope_path, org.BOOK_SCOPE_PATH_SQL),
    (org.org_unit_closure, org.ORG_UNIT_CLOSURE_SQL),
    (org.books_under_org_any_depth, org.BOOKS_UNDER_ORG_ANY_DEPTH_SQL),
    (channels.build_channel_lookups, channels.BUILD_CHANNEL_LOOKUPS_SQL),
    (channels.channel_lookup_conflicts, channels.CHANNEL_LOOKUP_CONFLICTS_SQL),
    (batch.prepare_batch, batch.PREPARE_BATCH_SQL),
    (batch.map_products, batch.MAP_PRODUCTS_SQL),
    (batch.classify_channel, batch.CLASSIFY_CHANNEL_SQL),
    (batch.label_pricing_rules, batch.LABEL_PRICING_RULES_SQL),
    (batch.unmapped_books_report, batch.UNMAPPED_BOOKS_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert assert_same_bag(query(spark, sf_dir), duck, sql) > 0


def test_shape_output_rows_and_dense_ids(spark, sf_dir, duck):
    out = batch.shape_output(spark, sf_dir)
    ids = sorted(r.id for r in out.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert_same_bag(out.drop("id"), duck, batch.SHAPE_OUTPUT_WITHOUT_ID_SQL)
