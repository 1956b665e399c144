"""Sales multiplier grids.

The rule table holds six grids.  Two adjustment grids push rules down the
product hierarchy with precedence (direct beats inherited, deepest ancestor
wins); four risk-code grids copy rules to every descendant with no
precedence.  Both products and rules are reference data, so the joins here
are between bounded tables; a rule on a root node is copied to every product,
which adaptive execution spreads over tasks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq, code_in
from ledgerloom.operators.hierarchy import LEVEL_COLUMNS, expand_rules, inherit_rules
from ledgerloom.sources.snapshots import new_run_dir, write_snapshot
from ledgerloom.sources.tables import read_table

#: Grids whose rules are inherited with precedence, with their dimensions.
INHERITED_GRIDS: dict[str, list[str]] = {
    "ADJUSTMENT": ["cc_code", "start_dt", "end_dt"],
    "ADJUSTMENT_PRE_REPRICING": ["cc_code", "start_dt", "end_dt"],
}

#: Grids whose rules are copied to all descendants, with their dimensions.
EXPANDED_GRIDS: dict[str, list[str]] = {
    "RISK_CODE_PRODUCT": ["start_dt", "end_dt", "src_risk_cd"],
    "RISK_CODE_PRODUCT_CCY": ["start_dt", "end_dt", "src_ccy_cd", "src_risk_cd"],
    "RISK_CODE_PRODUCT_CCY_PRE_REPRICING": ["start_dt", "end_dt", "src_ccy_cd", "src_risk_cd"],
    "RISK_CODE_PRODUCT_CCY_CHANNEL": ["start_dt", "end_dt", "src_ccy_cd", "src_risk_cd", "etrade_flag"],
}

#: Column layout of the combined grid table.
ALL_GRID_COLUMNS = [
    "grid_nm", "rss_product_id", "cc_code", "src_risk_cd", "src_ccy_cd", "etrade_flag", "start_dt", "end_dt", "multiplier",
]

_DIM_TYPES = {"cc_code": "string", "src_risk_cd": "string", "src_ccy_cd": "string", "etrade_flag": "string",
              "start_dt": "date", "end_dt": "date"}


def grid_rules(rules: DataFrame, grid: str, system: str) -> DataFrame:
    """Rules of one grid and system (codes compared without trailing blanks)."""
    return rules.where(code_eq("grid_nm", grid) & code_eq("src_system_cd", system))


def grid_frame(rules: DataFrame, product: DataFrame, grid: str, system: str, wanted: DataFrame | None = None) -> DataFrame:
    """One grid's rows in its own column layout; with ``wanted`` (products with the codes that are
    looked up) only the rows for those."""
    selected = grid_rules(rules, grid, system)
    dims = {**INHERITED_GRIDS, **EXPANDED_GRIDS}[grid]
    if wanted is not None:
        wanted = wanted.select("rss_product_id", *grid_codes(grid)).distinct()
    return (inherit_rules if grid in INHERITED_GRIDS else expand_rules)(selected, product, dims, wanted=wanted)


def grid_codes(grid: str) -> list[str]:
    """The dimensions of a grid without its period."""
    return [d for d in {**INHERITED_GRIDS, **EXPANDED_GRIDS}[grid] if d not in ("start_dt", "end_dt")]


def build_grids(rules: DataFrame, product: DataFrame, system: str, wanted: DataFrame | None = None) -> dict[str, DataFrame]:
    """All six grids of ``system``, or what ``wanted`` looks up in them."""
    names = list(INHERITED_GRIDS) + list(EXPANDED_GRIDS)
    return {g: grid_frame(rules, product, g, system, wanted) for g in names}


def to_combined_layout(grid: str, df: DataFrame) -> DataFrame:
    """A grid's rows in the combined layout, unused dimensions NULL."""
    cols = []
    for c in ALL_GRID_COLUMNS:
        if c == "grid_nm":
            cols.append(F.lit(grid).alias(c))
        elif c in df.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(_DIM_TYPES[c]).alias(c))
    return df.select(*cols)


def combined_grids(grids: dict[str, DataFrame]) -> DataFrame:
    out = None
    for g, df in grids.items():
        part = to_combined_layout(g, df)
        out = part if out is None else out.unionByName(part)
    return out


def write_grids(grids: dict[str, DataFrame], run_dir: str) -> DataFrame:
    """Write each grid as its own table ``run_dir/<grid>`` in its own column
    layout and return the union of the written tables in the combined layout.

    The six writes are independent Spark jobs, submitted together so the
    cluster runs them side by side; any failure fails the whole step.
    """
    with ThreadPoolExecutor(max_workers=len(grids) or 1) as pool:
        futures = {g: pool.submit(write_snapshot, df, f"{run_dir}/{g}") for g, df in grids.items()}
        written = {g: f.result() for g, f in futures.items()}
    return combined_grids(written)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "grid_rule"), read_table(spark, data_dir, "product")


def inherit_adjustment_grid(spark: SparkSession, data_dir: str, grid: str = "ADJUSTMENT", system: str = "MAIN") -> DataFrame:
    """Adjustment multipliers per product, cost centre and period, with precedence."""
    rules, product = _inputs(spark, data_dir)
    return grid_frame(rules, product, grid, system)


def inherit_adjustment_grid_pre_repricing(spark: SparkSession, data_dir: str, system: str = "MAIN") -> DataFrame:
    """The adjustment grid of the pre-repricing multipliers."""
    return inherit_adjustment_grid(spark, data_dir, "ADJUSTMENT_PRE_REPRICING", system)


def _expanded(spark: SparkSession, data_dir: str, grid: str, system: str) -> DataFrame:
    rules, product = _inputs(spark, data_dir)
    df = grid_frame(rules, product, grid, system)
    return df.select("rss_product_id", *EXPANDED_GRIDS[grid], "multiplier")


def expand_risk_grid(spark: SparkSession, data_dir: str, system: str = "MAIN") -> DataFrame:
    """Risk-code multipliers per product, direct and copied to descendants."""
    return _expanded(spark, data_dir, "RISK_CODE_PRODUCT", system)


def expand_risk_ccy_grid(spark: SparkSession, data_dir: str, system: str = "MAIN") -> DataFrame:
    """Risk-code and currency multipliers per product."""
    return _expanded(spark, data_dir, "RISK_CODE_PRODUCT_CCY", system)


def expand_risk_ccy_pre_repricing_grid(spark: SparkSession, data_dir: str, system: str = "MAIN") -> DataFrame:
    """Pre-repricing risk-code and currency multipliers per product."""
    return _expanded(spark, data_dir, "RISK_CODE_PRODUCT_CCY_PRE_REPRICING", system)


def expand_risk_ccy_channel_grid(spark: SparkSession, data_dir: str, system: str = "MAIN") -> DataFrame:
    """Risk-code, currency and electronic-channel multipliers per product."""
    return _expanded(spark, data_dir, "RISK_CODE_PRODUCT_CCY_CHANNEL", system)


def build_sales_grids(spark: SparkSession, data_dir: str, system: str = "MAIN") -> DataFrame:
    """Write the six grids of ``system`` as separate tables and return their union."""
    rules, product = _inputs(spark, data_dir)
    return write_grids(build_grids(rules, product, system), new_run_dir(spark, "sales_grids"))


def grid_rule_conflicts(spark: SparkSession, data_dir: str, system: str = "MAIN") -> DataFrame:
    """Grid keys of a product that carry two or more distinct multipliers."""
    rules, product = _inputs(spark, data_dir)
    rows = combined_grids(build_grids(rules, product, system))
    keys = ALL_GRID_COLUMNS[:-1]
    agg = rows.groupBy(*keys).agg(
        F.countDistinct("multiplier").alias("n_multipliers"),
        F.min("multiplier").alias("min_multiplier"),
        F.max("multiplier").alias("max_multiplier"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.where(F.col("n_multipliers") >= 2)


def orphan_grid_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that can never take effect, with the first reason that applies."""
    rules, product = _inputs(spark, data_dir)
    known = product.select(F.explode(F.array("rss_product_id", *LEVEL_COLUMNS)).alias("_known")).where(
        F.col("_known").isNotNull()
    ).distinct().withColumn("_is_known", F.lit(True))
    tagged = rules.join(known, F.col("rss_product_id") == F.col("_known"), "left")
    flag_ok = F.coalesce(code_in("with_children", ["Y", "N"]), F.lit(False))
    null_dim = (
        F.coalesce(code_in("grid_nm", list(INHERITED_GRIDS)), F.lit(False))
        & F.coalesce(code_eq("with_children", "Y"), F.lit(False))
        & (F.col("cc_code").isNull() | F.col("start_dt").isNull() | F.col("end_dt").isNull())
    )
    reason = (
        F.when(~flag_ok, F.lit("bad_child_flag"))
        .when(F.col("_is_known").isNull(), F.lit("unknown_node"))
        .when(null_dim, F.lit("null_dimension"))
    )
    out = tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select("grid_nm", "src_system_cd", "rss_product_id", "with_children", "cc_code", "start_dt", "end_dt",
                      "multiplier", "reason")



# Reference SQL (DuckDB, views named after the tables).  Shaped differently
# from the Spark plans: IN-list hierarchy matches, correlated maxima, NOT EXISTS.

_LEVELS_IN = "(p.rss_product_lvl1_id, p.rss_product_lvl2_id, p.rss_product_lvl3_id, p.rss_product_lvl4_id, p.rss_product_lvl5_id)"

INHERITED_GRID_SQL = """
WITH r AS (SELECT * FROM grid_rule WHERE rtrim(grid_nm) = '{grid}' AND rtrim(src_system_cd) = 'MAIN'),
d AS (SELECT rss_product_id, cc_code, start_dt, end_dt, multiplier FROM r WHERE rtrim(with_children) = 'N'),
c AS (
  SELECT p.rss_product_id, r.cc_code, r.start_dt, r.end_dt, r.multiplier, n.product_hierarchy_depth AS depth
  FROM r
  JOIN (SELECT DISTINCT rss_product_id, product_hierarchy_depth FROM product WHERE product_hierarchy_depth IS NOT NULL) n
    ON n.rss_product_id = r.rss_product_id
  JOIN product p ON r.rss_product_id IN {levels}
  WHERE rtrim(r.with_children) = 'Y' AND r.cc_code IS NOT NULL AND r.start_dt IS NOT NULL AND r.end_dt IS NOT NULL),
s AS (SELECT * FROM c WHERE depth = (SELECT max(c2.depth) FROM c c2 WHERE c2.rss_product_id = c.rss_product_id
        AND c2.cc_code = c.cc_code AND c2.start_dt = c.start_dt AND c2.end_dt = c.end_dt))
SELECT * FROM d
UNION ALL
SELECT rss_product_id, cc_code, start_dt, end_dt, multiplier FROM s
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.rss_product_id = s.rss_product_id AND d.cc_code = s.cc_code
                  AND d.start_dt = s.start_dt AND d.end_dt = s.end_dt)
"""

INHERIT_ADJUSTMENT_GRID_SQL = INHERITED_GRID_SQL.format(grid="ADJUSTMENT", levels=_LEVELS_IN)
INHERIT_ADJUSTMENT_GRID_PRE_REPRICING_SQL = INHERITED_GRID_SQL.format(grid="ADJUSTMENT_PRE_REPRICING", levels=_LEVELS_IN)

EXPANDED_GRID_SQL = """
WITH r AS (SELECT * FROM grid_rule WHERE rtrim(grid_nm) = '{grid}' AND rtrim(src_system_cd) = 'MAIN')
SELECT rss_product_id, {dims}, multiplier FROM r WHERE rtrim(with_children) = 'N'
UNION
SELECT p.rss_product_id, {rdims}, r.multiplier FROM r JOIN product p ON r.rss_product_id IN {levels}
WHERE rtrim(r.with_children) = 'Y'
"""


def _expanded_sql(grid: str) -> str:
    dims = EXPANDED_GRIDS[grid]
    return EXPANDED_GRID_SQL.format(grid=grid, dims=", ".join(dims), rdims=", ".join(f"r.{d}" for d in dims),
                                    levels=_LEVELS_IN)


EXPAND_RISK_GRID_SQL = _expanded_sql("RISK_CODE_PRODUCT")
EXPAND_RISK_CCY_GRID_SQL = _expanded_sql("RISK_CODE_PRODUCT_CCY")
EXPAND_RISK_CCY_PRE_REPRICING_GRID_SQL = _expanded_sql("RISK_CODE_PRODUCT_CCY_PRE_REPRICING")
EXPAND_RISK_CCY_CHANNEL_GRID_SQL = _expanded_sql("RISK_CODE_PRODUCT_CCY_CHANNEL")


def _combined_sql() -> str:
    parts = []
    for g, sql in [("ADJUSTMENT", INHERIT_ADJUSTMENT_GRID_SQL),
                   ("ADJUSTMENT_PRE_REPRICING", INHERIT_ADJUSTMENT_GRID_PRE_REPRICING_SQL)]:
        parts.append(f"SELECT '{g}' AS grid_nm, rss_product_id, cc_code, NULL::VARCHAR AS src_risk_cd, "
                     f"NULL::VARCHAR AS src_ccy_cd, NULL::VARCHAR AS etrade_flag, start_dt, end_dt, multiplier FROM ({sql})")
    for g in EXPANDED_GRIDS:
        dims = EXPANDED_GRIDS[g]
        sel = ", ".join(c if c in dims or c in ("rss_product_id", "multiplier") else
                        (f"NULL::VARCHAR AS {c}" if c != "grid_nm" else f"'{g}' AS grid_nm") for c in ALL_GRID_COLUMNS)
        parts.append(f"SELECT {sel} FROM ({_expanded_sql(g)})")
    return "\nUNION ALL\n".join(parts)


BUILD_SALES_GRIDS_SQL = _combined_sql()

GRID_RULE_CONFLICTS_SQL = f"""
SELECT grid_nm, rss_product_id, cc_code, src_risk_cd, src_ccy_cd, etrade_flag, start_dt, end_dt,
       count(DISTINCT multiplier) AS n_multipliers, min(multiplier) AS min_multiplier,
       max(multiplier) AS max_multiplier, count(*) AS n_rows
FROM ({BUILD_SALES_GRIDS_SQL}) g
GROUP BY ALL HAVING count(DISTINCT multiplier) >= 2
"""

ORPHAN_GRID_RULES_SQL = """
SELECT grid_nm, src_system_cd, rss_product_id, with_children, cc_code, start_dt, end_dt, multiplier,
  CASE WHEN with_children IS NULL OR rtrim(with_children) NOT IN ('Y', 'N') THEN 'bad_child_flag'
       WHEN NOT EXISTS (SELECT 1 FROM product p WHERE r.rss_product_id IN (p.rss_product_id, p.rss_product_lvl1_id,
            p.rss_product_lvl2_id, p.rss_product_lvl3_id, p.rss_product_lvl4_id, p.rss_product_lvl5_id)) THEN 'unknown_node'
       WHEN rtrim(grid_nm) IN ('ADJUSTMENT', 'ADJUSTMENT_PRE_REPRICING') AND rtrim(with_children) = 'Y'
            AND (cc_code IS NULL OR start_dt IS NULL OR end_dt IS NULL) THEN 'null_dimension' END AS reason
FROM grid_rule r
WHERE reason IS NOT NULL
"""
