"""Organisation scope of books.

Books belong to the structured-products business when their transit's
management unit reports directly to one of the chosen rollup units.  The
organisation tree and the book list are reference tables, so these are joins
of bounded frames; the deep variant walks the tree with a transitive closure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq
from ledgerloom.operators.hierarchy import transitive_closure
from ledgerloom.plans.params import DEFAULT_PARAMS
from ledgerloom.sources.tables import read_table


def system_books(book: DataFrame, system: str, excluded_prefix: str | None) -> DataFrame:
    books = book.where(code_eq("src_system_cd", system))
    if excluded_prefix:
        books = books.where(~F.col("src_book_id").startswith(excluded_prefix))
    return books


def scope_books(
    book: DataFrame,
    org_unit: DataFrame,
    system: str = DEFAULT_PARAMS.system,
    roots: Sequence[int] = DEFAULT_PARAMS.scope_roots,
    level: int = DEFAULT_PARAMS.scope_level,
    excluded_prefix: str = DEFAULT_PARAMS.excluded_book_prefix,
) -> DataFrame:
    """Distinct ``src_book_id`` of books whose transit's parent unit has a root as parent (one hop)."""
    root = org_unit.where(F.col("unit_id").isin(list(roots)) & (F.col("rollup_level") == level)).select(
        F.col("unit_id").alias("_root")
    )
    mgmt = org_unit.join(root, F.col("parent_unit_id") == F.col("_root"), "left_semi").select(
        F.col("unit_id").alias("_mgmt")
    )
    transit = org_unit.join(mgmt, F.col("parent_unit_id") == F.col("_mgmt"), "left_semi").select(
        F.col("unit_id").alias("_transit")
    )
    books = system_books(book, system, excluded_prefix)
    return books.join(transit, F.col("transit_number") == F.col("_transit"), "left_semi").select("src_book_id").distinct()


def scope_books_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books of the structured-products business."""
    return scope_books(read_table(spark, data_dir, "book"), read_table(spark, data_dir, "org_unit"))


def book_scope_path(spark: SparkSession, data_dir: str, system: str = DEFAULT_PARAMS.system) -> DataFrame:
    """For each book of ``system``: transit, management unit, its parent and that
    parent's level, and whether the book is in the structured scope."""
    book = read_table(spark, data_dir, "book")
    org = read_table(spark, data_dir, "org_unit")
    t = org.select(F.col("unit_id").alias("transit_unit"), F.col("parent_unit_id").alias("mgmt_unit"))
    m = org.select(F.col("unit_id").alias("_m"), F.col("parent_unit_id").alias("parent_unit"))
    r = org.select(F.col("unit_id").alias("_r"), F.col("rollup_level").cast("int").alias("parent_level"))
    scope = scope_books(book, org).select(F.col("src_book_id").alias("_s")).withColumn("in_scope", F.lit(True))
    out = (
        book.where(code_eq("src_system_cd", system))
        .join(t, F.col("transit_number") == F.col("transit_unit"), "left")
        .join(m, F.col("mgmt_unit") == F.col("_m"), "left")
        .join(r, F.col("parent_unit") == F.col("_r"), "left")
        .join(scope, F.col("src_book_id") == F.col("_s"), "left")
    )
    return out.select("src_book_id", "transit_unit", "mgmt_unit", "parent_unit", "parent_level",
                      F.coalesce(F.col("in_scope"), F.lit(False)).alias("in_scope"))


def org_unit_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (unit, ancestor) pair reachable through parent links, with the distance."""
    return transitive_closure(read_table(spark, data_dir, "org_unit"))


def books_under_org_any_depth(
    spark: SparkSession,
    data_dir: str,
    roots: Sequence[int] = DEFAULT_PARAMS.scope_roots,
    system: str = DEFAULT_PARAMS.system,
    excluded_prefix: str = DEFAULT_PARAMS.excluded_book_prefix,
) -> DataFrame:
    """Books whose transit lies anywhere below the roots, with the fewest steps."""
    closure = transitive_closure(read_table(spark, data_dir, "org_unit"), ancestors=roots)
    books = system_books(read_table(spark, data_dir, "book"), system, excluded_prefix)
    joined = books.join(closure, F.col("transit_number") == F.col("unit_id"), "inner")
    return joined.groupBy("src_book_id").agg(F.min("distance").cast("int").alias("distance"))


SCOPE_BOOKS_BY_ORG_SQL = """
SELECT DISTINCT b.src_book_id FROM book b
WHERE rtrim(b.src_system_cd) = 'MAIN' AND NOT starts_with(b.src_book_id, 'ZZ')
  AND EXISTS (SELECT 1 FROM org_unit t JOIN org_unit m ON t.parent_unit_id = m.unit_id
              JOIN org_unit r ON m.parent_unit_id = r.unit_id
              WHERE t.unit_id = b.transit_number AND r.unit_id IN (71001, 71002, 71003) AND r.rollup_level = 7)
"""

BOOK_SCOPE_PATH_SQL = f"""
SELECT b.src_book_id, t.unit_id AS transit_unit, t.parent_unit_id AS mgmt_unit, m.parent_unit_id AS parent_unit,
       r.rollup_level::INTEGER AS parent_level, b.src_book_id IN ({SCOPE_BOOKS_BY_ORG_SQL}) AS in_scope
FROM book b LEFT JOIN org_unit t ON t.unit_id = b.transit_number
LEFT JOIN org_unit m ON m.unit_id = t.parent_unit_id LEFT JOIN org_unit r ON r.unit_id = m.parent_unit_id
WHERE rtrim(b.src_system_cd) = 'MAIN'
"""

ORG_UNIT_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT unit_id AS c, parent_unit_id AS p FROM org_unit WHERE parent_unit_id IS NOT NULL),
w(unit_id, ancestor_id, distance) AS (
  SELECT c, p, 1 FROM e
  UNION SELECT w.unit_id, e.p, w.distance + 1 FROM w JOIN e ON e.c = w.ancestor_id WHERE w.distance < 64)
SELECT unit_id, ancestor_id, min(distance)::INTEGER AS distance FROM w GROUP BY unit_id, ancestor_id
"""

BOOKS_UNDER_ORG_ANY_DEPTH_SQL = f"""
SELECT b.src_book_id, min(c.distance)::INTEGER AS distance
FROM book b JOIN ({ORG_UNIT_CLOSURE_SQL}) c ON c.unit_id = b.transit_number
WHERE rtrim(b.src_system_cd) = 'MAIN' AND NOT starts_with(b.src_book_id, 'ZZ') AND c.ancestor_id IN (71001, 71002, 71003)
GROUP BY b.src_book_id
"""
