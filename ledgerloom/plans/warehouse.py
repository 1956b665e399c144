"""A warehouse folder that daily loads update, with readers that never see half a load.

Every load writes new tables into a folder of its own below the warehouse.  It is published by one
more catalogue, a small written table that names the folder of every table; readers follow
the newest one.  Until then they see the tables as they were, also if the load fails.  Then what no
catalogue names any more is removed: work tables, tables of runs that broke off, and tables
that the load has replaced.

The run log is one table in place, partitioned by extract.  A load replaces only its own messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import controls
from ledgerloom.plans.load import LoadResult, load_batch
from ledgerloom.plans.params import DEFAULT_PARAMS, LoadParams
from ledgerloom.sources.snapshots import new_run_dir, remove_work_tables, write_snapshot
from ledgerloom.sources.tables import read_table

#: Type, code and message in the log of a load that succeeded.
LOADED = (2, 0, "loaded")


class Warehouse:
    """The tables of a warehouse folder.

    The object removes the folders of its own runs only.  What an earlier process left there
    is not published and stays until someone removes it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.runs = spark, root, []

    @classmethod
    def create(cls, spark: SparkSession, history: DataFrame, fx_rate: DataFrame, run_log: DataFrame) -> Warehouse:
        """A new warehouse in the work folder with its first tables."""
        warehouse = cls(spark, new_run_dir(spark, "warehouse"))
        run = warehouse.new_run()
        write_snapshot(run_log.select("extract_id", "type", "code", "message"), warehouse.log_path, partition_by=["extract_id"], cluster=True)
        for name, table in (("trade_history", history), ("fx_rate", fx_rate)):
            write_snapshot(table, f"{run}/{name}")
        warehouse._write_catalogue(1, {"trade_history": f"{run}/trade_history", "fx_rate": f"{run}/fx_rate"})
        return warehouse

    @property
    def log_path(self) -> str:
        return f"{self.root}/run_log"

    def new_run(self) -> str:
        """A new folder for the tables of one run."""
        self.runs.append(new_run_dir(self.spark, "runs", self.root))
        return self.runs[-1]

    def _catalogue(self) -> tuple[int, dict[str, str]]:
        rows = self.spark.read.schema("name string, path string, version int").parquet(f"{self.root}/catalogue")
        newest = rows.agg(F.max("version")).first()[0]
        return newest, {r["name"]: r["path"] for r in rows.where(F.col("version") == newest).collect()}

    def _write_catalogue(self, version: int, tables: dict[str, str]) -> None:
        rows = self.spark.createDataFrame([(*t, version) for t in sorted(tables.items())], "name string, path string, version int")
        rows.coalesce(1).write.mode("append").partitionBy("version").parquet(f"{self.root}/catalogue")

    def tables(self) -> dict[str, str]:
        """The path of every published table."""
        return self._catalogue()[1] | {"run_log": self.log_path}

    def read(self, name: str) -> DataFrame:
        return controls.read_log(self.spark, self.log_path) if name == "run_log" else self.spark.read.parquet(self.tables()[name])

    def publish(self, tables: dict[str, str]) -> None:
        """Let readers see ``tables`` (names and paths) besides the others, in one step."""
        version, named = self._catalogue()
        self._write_catalogue(version + 1, named | tables)

    def clean_up(self) -> list[str]:
        """Remove the tables of all runs that are not published; returns their paths."""
        published = self.tables().values()
        return [path for run in self.runs for path in remove_work_tables(self.spark, run, published)]

    def load(self, data_dir: str, params: LoadParams = DEFAULT_PARAMS) -> LoadResult:
        """Run the daily load on the warehouse's own history and rates and publish it.

        A run that a gate or an error stops changes nothing.  Loading the same extract again
        gives the same tables.
        """
        current = {name: self.read(name) for name in ("trade_history", "fx_rate")}
        try:
            result = load_batch(self.spark, data_dir, params, run_dir=self.new_run(), current=current)
            if result.passed:
                self.publish({name.removeprefix("grid_"): path for name, path in result.tables.items() if name != "extract_log"})
                extract = controls.latest_extract(read_table(self.spark, data_dir, "etl_control"), params.control_source)
                controls.replace_log_slice(self.log_path, extract, self.spark, *LOADED)
        finally:
            self.clean_up()
        return result

    def sizes(self) -> DataFrame:
        """``table_nm`` and ``n_rows`` of every table that the folder holds."""
        counts = [(name, self.read(name).count()) for name in sorted(self.tables())]
        return self.spark.createDataFrame(counts, "table_nm string, n_rows bigint")
