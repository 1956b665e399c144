"""Reports on the flattened product hierarchy, run before grids are pushed
down it: the (ancestor, product) pairs, subtree fan-out, parent edges and
rows whose level columns contradict their depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.hierarchy import LEVEL_COLUMNS
from ledgerloom.operators.hierarchy import descendant_pairs as _pairs
from ledgerloom.sources.tables import read_table


def _product_ids(product: DataFrame, name: str) -> DataFrame:
    return product.select(F.col("rss_product_id").alias(name)).distinct().withColumn(f"{name}_hit", F.lit(True))


def hierarchy_pairs(product: DataFrame) -> DataFrame:
    """Distinct (ancestor_id, rss_product_id, level) with the smallest level."""
    return _pairs(product).groupBy("ancestor_id", "rss_product_id").agg(F.min("level").alias("level"))


def product_descendant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (ancestor, product) pair of the flattened hierarchy."""
    return hierarchy_pairs(read_table(spark, data_dir, "product"))


def product_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hierarchy node: products under it, whether it is a product, deepest depth."""
    product = read_table(spark, data_dir, "product")
    depth = product.select(F.col("rss_product_id").alias("_pid"), "product_hierarchy_depth")
    pairs = hierarchy_pairs(product).join(depth, F.col("rss_product_id") == F.col("_pid"), "left")
    sizes = pairs.groupBy("ancestor_id").agg(
        F.countDistinct("rss_product_id").alias("n_products"),
        F.max("product_hierarchy_depth").cast("int").alias("max_level"),
    )
    ids = _product_ids(product, "_node")
    out = sizes.join(ids, F.col("ancestor_id") == F.col("_node"), "left")
    return out.select("ancestor_id", "n_products", F.coalesce(F.col("_node_hit"), F.lit(False)).alias("is_product"),
                      "max_level")


def product_parent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent of each product of depth two or more, from its level columns."""
    product = read_table(spark, data_dir, "product")
    d = F.col("product_hierarchy_depth")
    levels = F.array(*LEVEL_COLUMNS)
    edges = product.where(d >= 2).select(
        "rss_product_id", d.cast("int").alias("depth"), F.try_element_at(levels, (d - 1).cast("int")).alias("parent_id")
    )
    ids = _product_ids(product, "_parent")
    out = edges.join(ids, F.col("parent_id") == F.col("_parent"), "left")
    return out.select("rss_product_id", "depth", "parent_id",
                      F.coalesce(F.col("_parent_hit"), F.lit(False)).alias("parent_exists"))


def product_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """(product, issue) for rows whose level columns contradict their depth or
    name ancestors that are not products."""
    product = read_table(spark, data_dir, "product")
    d = F.col("product_hierarchy_depth")
    lv = F.array(*[F.struct(F.lit(i + 1).alias("i"), F.col(c).alias("x")) for i, c in enumerate(LEVEL_COLUMNS)])
    own = F.filter(lv, lambda s: s["i"] == d)
    self_missing = F.coalesce(F.try_element_at(own, F.lit(1))["x"] != F.col("rss_product_id"), F.lit(True))
    gap = F.exists(lv, lambda s: (s["i"] < d) & s["x"].isNull())
    extra = F.exists(lv, lambda s: (s["i"] > d) & s["x"].isNotNull())
    checks = F.array(
        F.when(d.isNull(), F.lit("depth_null")),
        F.when(d.isNotNull() & self_missing, F.lit("self_missing")),
        F.when(d.isNotNull() & gap, F.lit("gap")),
        F.when(d.isNotNull() & extra, F.lit("extra_level")),
    )
    shape_issues = product.select("rss_product_id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("issue"))
    listed = product.select("rss_product_id", F.explode(F.array(*LEVEL_COLUMNS)).alias("_anc")).where(
        F.col("_anc").isNotNull()
    )
    ids = product.select(F.col("rss_product_id").alias("_anc")).distinct()
    unknown = listed.join(ids, "_anc", "left_anti").select("rss_product_id", F.lit("unknown_ancestor").alias("issue"))
    return shape_issues.unionByName(unknown).distinct()


_LV = ["rss_product_lvl1_id", "rss_product_lvl2_id", "rss_product_lvl3_id", "rss_product_lvl4_id", "rss_product_lvl5_id"]
_UNPIVOT = " UNION ALL ".join(f"SELECT rss_product_id, {c} AS ancestor_id, {i + 1} AS level FROM product"
                              for i, c in enumerate(_LV))

PRODUCT_DESCENDANT_PAIRS_SQL = f"""
SELECT ancestor_id, rss_product_id, min(level)::INTEGER AS level
FROM ({_UNPIVOT}) u WHERE ancestor_id IS NOT NULL GROUP BY ancestor_id, rss_product_id
"""

PRODUCT_SUBTREE_SIZES_SQL = f"""
WITH pairs AS ({PRODUCT_DESCENDANT_PAIRS_SQL})
SELECT a.ancestor_id, count(DISTINCT a.rss_product_id) AS n_products,
       EXISTS (SELECT 1 FROM product x WHERE x.rss_product_id = a.ancestor_id) AS is_product,
       max(p.product_hierarchy_depth)::INTEGER AS max_level
FROM pairs a JOIN product p ON p.rss_product_id = a.rss_product_id
GROUP BY a.ancestor_id
"""

PRODUCT_PARENT_EDGES_SQL = """
WITH e AS (
  SELECT rss_product_id, product_hierarchy_depth::INTEGER AS depth,
         CASE product_hierarchy_depth WHEN 2 THEN rss_product_lvl1_id WHEN 3 THEN rss_product_lvl2_id
              WHEN 4 THEN rss_product_lvl3_id WHEN 5 THEN rss_product_lvl4_id END AS parent_id
  FROM product WHERE product_hierarchy_depth >= 2)
SELECT e.*, coalesce(e.parent_id IN (SELECT rss_product_id FROM product), false) AS parent_exists FROM e
"""

PRODUCT_HIERARCHY_CHECK_SQL = f"""
WITH u AS ({_UNPIVOT}), p AS (SELECT rss_product_id, product_hierarchy_depth AS d FROM product)
SELECT DISTINCT rss_product_id, 'depth_null' AS issue FROM p WHERE d IS NULL
UNION SELECT p.rss_product_id, 'self_missing' FROM p WHERE d IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM u WHERE u.rss_product_id = p.rss_product_id AND u.level = p.d AND u.ancestor_id = p.rss_product_id)
UNION SELECT p.rss_product_id, 'gap' FROM p JOIN u ON u.rss_product_id = p.rss_product_id
  WHERE u.level < p.d AND u.ancestor_id IS NULL
UNION SELECT p.rss_product_id, 'extra_level' FROM p JOIN u ON u.rss_product_id = p.rss_product_id
  WHERE u.level > p.d AND u.ancestor_id IS NOT NULL
UNION SELECT u.rss_product_id, 'unknown_ancestor' FROM u WHERE u.ancestor_id IS NOT NULL
  AND u.ancestor_id NOT IN (SELECT rss_product_id FROM product)
"""
