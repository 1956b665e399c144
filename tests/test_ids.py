"""Dense ids from the places of rows in written files."""

from __future__ import annotations

import pytest

from ledgerloom.operators import ids
from ledgerloom.operators.ids import assign_ids, number_rows
from ledgerloom.plans import audit, load
from ledgerloom.sources import snapshots
from ledgerloom.sources.snapshots import new_run_dir, write_snapshot


@pytest.fixture
def written(monkeypatch):
    """The columns of every table written while the test runs."""
    tables = []

    def spy(df, path, *args, **kwargs):
        tables.append((path.rsplit("/", 1)[-1], df.columns))
        return write_snapshot(df, path, *args, **kwargs)

    for module in (ids, load, audit, snapshots):
        monkeypatch.setattr(module, "write_snapshot", spy, raising=False)
    return tables


def test_ids_are_dense_and_stay(spark):
    table = write_snapshot(spark.range(1000, numPartitions=7).selectExpr("id AS v", "'x' AS id"), new_run_dir(spark, "test_ids") + "/t")
    first, second = ({r["v"]: r["id"] for r in number_rows(table, start=5).collect()} for _ in range(2))
    assert sorted(first.values()) == list(range(5, 1005)) and first == second
    assert number_rows(table).where("v = 17").count() == 1  # filtered after numbering


def test_one_partition_of_a_table_is_numbered_for_itself(spark):
    rows = spark.range(300, numPartitions=5).selectExpr("id AS v", "id % 3 = 0 AS kept")
    table = write_snapshot(rows, new_run_dir(spark, "test_ids") + "/t", partition_by=["kept"])
    got = number_rows(table.where("kept")).collect()
    assert sorted(r["id"] for r in got) == list(range(1, 101)) and all(r["v"] % 3 == 0 for r in got)


def test_no_rows_and_one_write(spark, written):
    assert number_rows(write_snapshot(spark.range(0), new_run_dir(spark, "test_ids") + "/t")).count() == 0
    assert sorted(r["n"] for r in assign_ids(spark.range(9).toDF("v"), id_col="n").collect()) == list(range(1, 10))
    assert len(written) == 1


def test_the_load_writes_its_output_once(spark, sf_dir, written):
    result = load.load_batch(spark, sf_dir)
    numbers = sorted(r.id for r in result.output.select("id").collect())
    assert result.passed and numbers == list(range(1, len(numbers) + 1))
    assert [name for name, columns in written if "grid_info" in columns] == ["output"]
