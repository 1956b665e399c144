"""Prepare a training corpus: filter, deduplicate, decontaminate and pack documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import decontaminate, lines, packing, quality, simhash
from ledgerloom.llm.shared import save
from ledgerloom.sources.tables import read_table

#: Each stage takes (spark, docs, data_dir).  All but the last return documents.
STAGES = [
    ("quality rules", quality.keep_good),
    ("line dedup", lines.keep_first_lines),
    ("near-duplicate documents", simhash.keep_one_of_each),
    ("benchmark decontamination", decontaminate.drop_contaminated),
    ("best-fit packing", packing.pack_rest),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents.  Each stage's result is written to the
    shared work folder and read again, so a lost executor costs one stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
