"""Rows set aside before a load."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest

from ledgerloom.plans.quarantine import QUARANTINE_ROWS_SQL, quarantine_rows
from ledgerloom.sources.snapshots import work_root
from ledgerloom.sources.tables import read_table
from tests.conftest import duck_for


def rows(table):
    return Counter(str(r) for r in table)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_row_is_in_one_part(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    got = quarantine_rows(spark, folder).collect()
    want = duck_for(folder).sql(QUARANTINE_ROWS_SQL).fetchall()
    assert got and rows([*r[:5], list(r[5])] for r in got) == rows([*r[:5], list(r[5])] for r in want)
    run = max(glob.glob(f"{work_root(spark)}/quarantine/*"), key=os.path.getmtime)
    landing = read_table(spark, folder, "lake_landing")
    clean, bad = spark.read.parquet(f"{run}/batch"), spark.read.parquet(f"{run}/quarantine")
    assert clean.columns == landing.columns and bad.columns == [*landing.columns, "reasons"]
    assert rows(clean.union(bad.drop("reasons")).collect()) == rows(landing.collect())
