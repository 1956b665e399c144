"""Hierarchies: the flattened five-level product tree and parent-link trees.

A product row lists its ancestors from the root down in five level columns,
itself at its own depth.  ``key IN (lvl1, ..., lvl5)`` would make Spark plan a
nested-loop join; exploding the distinct level ids into (ancestor, product)
pairs turns every hierarchy match into an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerloom.functions.codes import code_eq
from ledgerloom.operators.relational import latest_per_key

#: The ancestor columns of a product row, root level first.
LEVEL_COLUMNS = [f"rss_product_lvl{i}_id" for i in range(1, 6)]


def descendant_pairs(
    product: DataFrame,
    id_col: str = "rss_product_id",
    level_cols: Sequence[str] = LEVEL_COLUMNS,
) -> DataFrame:
    """(ancestor_id, rss_product_id, level): one row per distinct non-NULL id
    in a product row's level columns; ``level`` is the first level listing it.

    Computed row by row with array functions (no shuffle); with unique product
    ids the pairs are distinct by construction.
    """
    levels = F.array(*[F.col(c) for c in level_cols])
    ids = F.array_distinct(F.filter(levels, lambda x: x.isNotNull()))
    pairs = product.select(F.col(id_col).alias("rss_product_id"), levels.alias("_levels"), F.explode(ids).alias("ancestor_id"))
    return pairs.select(
        "ancestor_id",
        "rss_product_id",
        F.array_position("_levels", F.col("ancestor_id")).cast("int").alias("level"),
    )


def _reached(rules: DataFrame, pairs: DataFrame, node_col: str, wanted: DataFrame | None) -> DataFrame:
    """Every rule on a node with each descendant ``_desc`` of it.

    ``wanted`` holds the products, and the codes with them, that will be looked up.  Each
    then meets the rules of its few ancestors, and no rule is copied to other products."""
    if wanted is None:
        return rules.join(pairs, F.col(node_col) == F.col("ancestor_id"), "inner")
    codes = [c for c in wanted.columns if c != node_col]
    asked = wanted.select(F.col(node_col).alias("_asked"), *[F.rtrim(c).alias(f"_asked_{c}") for c in codes])
    asked = asked.distinct().join(pairs, F.col("_asked") == F.col("_desc"))
    match = F.col(node_col) == F.col("ancestor_id")
    for c in codes:
        match = match & (F.rtrim(c) == F.col(f"_asked_{c}"))
    return rules.join(asked, match, "inner")


def _asked_for(rules: DataFrame, node_col: str, wanted: DataFrame | None) -> DataFrame:
    """The rules that are set on a product of ``wanted`` itself, with its codes."""
    if wanted is None:
        return rules
    return rules.join(
        wanted.select(*[(F.col(c) if c == node_col else F.rtrim(c)).alias(f"_asked_{c}") for c in wanted.columns]),
        [(F.col(c) if c == node_col else F.rtrim(c)) == F.col(f"_asked_{c}") for c in wanted.columns], "left_semi")


def inherit_rules(
    rules: DataFrame,
    product: DataFrame,
    dims: Sequence[str],
    values: Sequence[str] = ("multiplier",),
    node_col: str = "rss_product_id",
    child_flag: str = "with_children",
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Push rules down the hierarchy with precedence.

    Direct rules (flag 'N') pass through unchanged, repeats and NULLs included.
    Inherited rules (flag 'Y') with a NULL dimension, or on a node that is not a
    product with a known depth, are dropped; the rest reach every product
    listing their node.  Per (product, dims) only candidates from the deepest
    rule node survive (ties all kept), and a direct rule with the same product
    and dims suppresses them.

    With ``wanted`` (the product column and some of the text dims) the result is limited to
    its rows, and rules are not copied to products that nobody looks up.
    """
    dims, values = list(dims), list(values)
    out_cols = [node_col, *dims, *values]
    direct = _asked_for(rules.where(code_eq(child_flag, "N")).select(*out_cols), node_col, wanted)
    inherited = rules.where(code_eq(child_flag, "Y"))
    for d in dims:
        inherited = inherited.where(F.col(d).isNotNull())
    depth = product.where(F.col("product_hierarchy_depth").isNotNull()).select(
        F.col("rss_product_id").alias("_node"), F.col("product_hierarchy_depth").alias("_node_depth")
    )
    inherited = inherited.join(depth, F.col(node_col) == F.col("_node"), "inner")
    pairs = descendant_pairs(product).select("ancestor_id", F.col("rss_product_id").alias("_desc"))
    candidates = _reached(inherited, pairs, node_col, wanted).select(
        F.col("_desc").alias(node_col), *dims, *values, "_node_depth"
    )
    # codes are compared without trailing blanks and returned as stored
    keys = {f"_key_{d}": F.rtrim(d) if candidates.schema[d].dataType == StringType() else F.col(d) for d in dims}
    deepest = latest_per_key(candidates.withColumns(keys), [node_col, *keys], "_node_depth")
    survivors = deepest.join(direct.withColumns(keys).select(node_col, *keys).distinct(), [node_col, *keys], "left_anti")
    return direct.unionByName(survivors.select(*out_cols))


def expand_rules(
    rules: DataFrame,
    product: DataFrame,
    dims: Sequence[str],
    values: Sequence[str] = ("multiplier",),
    node_col: str = "rss_product_id",
    child_flag: str = "with_children",
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Direct rules ``UNION`` rules copied to every descendant, no precedence.

    NULL dimensions are kept and the values are part of the distinct row, so
    conflicting multipliers for the same keys all survive.  The rule's node need
    not be a product row itself.  ``wanted`` limits the result as in :func:`inherit_rules`.
    """
    dims, values = list(dims), list(values)
    out_cols = [node_col, *dims, *values]
    direct = _asked_for(rules.where(code_eq(child_flag, "N")).select(*out_cols), node_col, wanted)
    pairs = descendant_pairs(product).select("ancestor_id", F.col("rss_product_id").alias("_desc"))
    copied = _reached(rules.where(code_eq(child_flag, "Y")), pairs, node_col, wanted).select(
        F.col("_desc").alias(node_col), *dims, *values)
    return direct.unionByName(copied).distinct()


def transitive_closure(
    edges: DataFrame,
    child: str = "unit_id",
    parent: str = "parent_unit_id",
    ancestors: Sequence[int] | None = None,
) -> DataFrame:
    """(unit_id, ancestor_id, distance) for every ancestor reachable through
    parent links, with the fewest steps; with ``ancestors`` only for those.

    Breadth-first from the ancestors down: each round joins only the newest
    pairs with the edges and keeps pairs not seen before, so every pair is found
    first at its shortest distance and the loop ends when a round adds nothing
    (cycles included).  Each round's new pairs are checkpointed to the shared
    checkpoint folder, so no round is computed twice.
    """
    from ledgerloom.sources.snapshots import ensure_checkpoint_dir

    ensure_checkpoint_dir(edges.sparkSession)
    e = (
        edges.select(F.col(child).alias("_c"), F.col(parent).alias("_p"))
        .where(F.col("_c").isNotNull() & F.col("_p").isNotNull())
        .distinct()
    )
    top = e if ancestors is None else e.where(F.col("_p").isin(list(ancestors)))
    closure = frontier = top.select(
        F.col("_c").alias("unit_id"), F.col("_p").alias("ancestor_id"), F.lit(1).alias("distance")
    ).checkpoint()
    step = 1
    while True:
        step += 1
        frontier = (
            frontier.join(e, F.col("unit_id") == F.col("_p"), "inner")
            .select(F.col("_c").alias("unit_id"), "ancestor_id")
            .distinct()
            .join(closure.select("unit_id", "ancestor_id"), ["unit_id", "ancestor_id"], "left_anti")
            .withColumn("distance", F.lit(step))
            .checkpoint()
        )
        if frontier.isEmpty():
            return closure
        closure = closure.unionByName(frontier)
