"""Running a streaming aggregation to a changelog and reading its result.

Each micro-batch's updated rows are written by ``foreachBatch`` to
``<out>/changes/batch_id=<n>``.  A restarted query replays an uncommitted
batch with the same id, which overwrites the same folder, so a stop and
restart neither loses nor double-counts rows; the state itself lives in the
query's checkpoint.  The current result is the latest row per key across
the changelog, taken with a partial aggregation (no window, no single task).

Late rows are never dropped: the aggregations carry no watermark, so every
key's state is kept for the life of the query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.sources.snapshots import new_run_dir
from ledgerloom.sources.tables import read_table, table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    source_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the rows of table ``name``.

    ``source_dir`` is a folder whose Parquet files arrive over time; without it
    the table under ``data_dir`` is streamed (a single-file table through its
    folder and a file-name filter).
    """
    if schema is None:
        schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source_dir is not None:
        return reader.parquet(source_dir)
    path = table_path(data_dir, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(path.rsplit("/", 1)[0])
    return reader.parquet(path)


def run_to_changelog(stream: DataFrame, out_dir: str, output_mode: str = "update") -> None:
    """Process everything available now into ``out_dir`` and stop."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_result(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Latest row per key over the changelog (empty frame before the first batch)."""
    path = f"{out_dir}/changes"
    with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
    try:
        changes = spark.read.schema(with_batch).parquet(path)
    except AnalysisException:  # no batch has been written yet
        return spark.createDataFrame([], schema)
    values = [c for c in schema.names if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(*schema.names)


def run_stream(
    spark: SparkSession,
    stream: DataFrame,
    job: str,
    keys: Sequence[str],
    out_dir: str | None = None,
) -> DataFrame:
    """Run ``stream`` until caught up and return its current result.

    Pass the same ``out_dir`` again to resume from the last committed batch.
    """
    out_dir = out_dir or new_run_dir(spark, job)
    run_to_changelog(stream, out_dir)
    return current_result(spark, out_dir, keys, stream.schema)
