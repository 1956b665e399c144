"""Learned suggestions and anomaly flags over the batch.

``suggest_products`` learns, from batch rows the mapping rules did map, which
product each trade attribute points to, and proposes one for rows left on the
default product.  It is a back-off frequency model: the most specific
attribute seen in training decides (the book, then the book's organisation
unit, then the overall most frequent product).  Every
level is a grouped count, so training is a partial aggregation and scoring is
a join of the rows with one small table per level.

``revenue_outliers`` flags rows whose grid revenue is far from their peers'
(same book, product and size band) by a robust z-score: the distance from the
group median in units of the median absolute deviation.  Where a group is too
small, wider groups stand in, so every row is judged.  Medians come from
mergeable quantile sketches, so a dominant book is summarised map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq, trimmed
from ledgerloom.operators.lookup import bounded_broadcast
from ledgerloom.plans.batch import BatchInputs, processed
from ledgerloom.plans.params import DEFAULT_PARAMS
from ledgerloom.sources.snapshots import new_run_dir, write_snapshot
from ledgerloom.sources.tables import read_table, stage_landing

#: Robust z-score above which a revenue is flagged.
OUTLIER_Z = 3.5
#: Peers are trades alike in these; with fewer than ``MIN_PEERS`` of them, a wider group decides.
PEER_KEYS, MIN_PEERS = ["src_book_id", "rss_product_id", "size_band"], 5
#: Steps in which a group's distribution is summarised.
QUANTILES = 200
#: Median and mean absolute deviation of a normal distribution, as factors to its standard deviation.
_MAD_SCALE, _MEAN_AD_SCALE = 0.6745, 0.7979


def _features() -> list[tuple[str, Column]]:
    return [("book", trimmed("src_book_id")), ("unit", F.col("transit_number"))]


def mapped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows after product mapping, with their book's organisation unit and
    ``_mapped``: a rule assigned the product.  They are written once, since training
    and scoring read them several times."""
    inputs = BatchInputs(spark, data_dir)
    df = processed(stage_landing(spark, data_dir, "DLAKE"), inputs, stage="map")
    units = inputs.book.where(code_eq("src_system_cd", DEFAULT_PARAMS.system)).groupBy(trimmed("src_book_id").alias("_ub")).agg(
        F.min("transit_number").alias("transit_number"))
    df = df.join(bounded_broadcast(units, bound_by=inputs.book), trimmed("src_book_id") == F.col("_ub"), "left")
    mapped = (F.col("mapping_type").isNotNull() | F.col("_m_dated") | F.col("_m_plain")) & F.col("rss_product_id").isNotNull()
    rows = df.select("rss_trade_sk", "src_last_update_dt", "src_book_id", "src_security_id", "transit_number",
                     "rss_product_id", mapped.alias("_mapped"))
    return write_snapshot(rows, new_run_dir(spark, "mapped_rows") + "/rows")


def train_product_model(train: DataFrame, model_dir: str | None = None) -> dict[str, DataFrame]:
    """Per feature level: value -> (most frequent product, its share, support).

    With ``model_dir`` each level is written as a table there and read back,
    so scoring does not recompute the training rows."""
    models = {}
    for name, expr in _features():
        counts = train.select(expr.alias("_v"), "rss_product_id").where(F.col("_v").isNotNull()).groupBy(
            "_v", "rss_product_id"
        ).agg(F.count(F.lit(1)).alias("_c"))
        best = counts.groupBy("_v").agg(
            F.max(F.struct(F.col("_c"), (-F.col("rss_product_id")).alias("_neg"))).alias("_top"),
            F.sum("_c").alias("_support"),
        )
        models[name] = best.select(
            F.col("_v").alias(f"_v_{name}"),
            (-F.col("_top._neg")).alias(f"_p_{name}"),
            (F.col("_top._c") / F.col("_support")).alias(f"_conf_{name}"),
            F.col("_support").alias(f"_sup_{name}"),
        )
    overall = train.groupBy("rss_product_id").agg(F.count(F.lit(1)).alias("_c"))
    models["overall"] = overall.agg(
        F.max(F.struct("_c", (-F.col("rss_product_id")).alias("_neg"))).alias("_top"), F.sum("_c").alias("_support")
    ).select((-F.col("_top._neg")).alias("_p_overall"), (F.col("_top._c") / F.col("_support")).alias("_conf_overall"),
             F.col("_support").alias("_sup_overall"))
    if model_dir is not None:
        models = {name: write_snapshot(m, f"{model_dir}/{name}") for name, m in models.items()}
    return models


def score_products(rows: DataFrame, models: dict[str, DataFrame]) -> DataFrame:
    """Add suggested_product_id, basis, confidence and support by back-off."""
    out = rows
    names = [n for n, _ in _features()]
    for name, expr in _features():
        model = bounded_broadcast(models[name])
        out = out.withColumn(f"_k_{name}", expr).join(model, F.col(f"_k_{name}") == F.col(f"_v_{name}"), "left")
    overall = models["overall"].first()
    product, basis, conf, sup = (F.lit(None).cast("bigint"), F.lit(None).cast("string"),
                                 F.lit(None).cast("double"), F.lit(None).cast("bigint"))
    if overall is not None:
        product, basis = F.lit(overall["_p_overall"]).cast("bigint"), F.lit("overall")
        conf, sup = F.lit(float(overall["_conf_overall"])), F.lit(int(overall["_sup_overall"])).cast("bigint")
    for name in reversed(names):
        hit = F.col(f"_p_{name}").isNotNull()
        product = F.when(hit, F.col(f"_p_{name}")).otherwise(product)
        basis = F.when(hit, F.lit(name)).otherwise(basis)
        conf = F.when(hit, F.col(f"_conf_{name}")).otherwise(conf)
        sup = F.when(hit, F.col(f"_sup_{name}")).otherwise(sup)
    scored = out.withColumns({"suggested_product_id": product, "basis": basis, "confidence": conf, "support": sup})
    helper = [c for c in scored.columns if c.startswith(("_k_", "_v_", "_p_", "_conf_", "_sup_"))]
    return scored.drop(*helper)


def predict_product_for_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested products for batch rows that every mapping rule left on the default product."""
    rows = mapped_rows(spark, data_dir)
    models = train_product_model(rows.where(F.col("_mapped")), new_run_dir(spark, "product_model"))
    unmapped = rows.where(~F.col("_mapped"))
    return score_products(unmapped, models).select(
        "rss_trade_sk", "src_last_update_dt", "src_book_id", "src_security_id", "suggested_product_id", "basis",
        "confidence", "support",
    )


def holdout_accuracy(spark: SparkSession, data_dir: str, test_share: int = 5, by: str = "src_book_id") -> tuple[float, float]:
    """(model accuracy, majority-class accuracy) on mapped rows held out by ``by``: whole
    books, as most rows to suggest for are in books without a mapped trade, or
    ``rss_trade_sk`` for new trades in known books."""
    rows = mapped_rows(spark, data_dir).where(F.col("_mapped"))
    held = F.pmod(F.xxhash64(by), F.lit(test_share)) == 0
    train, test = rows.where(~held), rows.where(held)
    scored = score_products(test, train_product_model(train))
    acc = scored.agg(F.avg((F.col("suggested_product_id") == F.col("rss_product_id")).cast("double"))).first()[0]
    top = train.groupBy("rss_product_id").count().orderBy(F.desc("count"), "rss_product_id").first()
    base = test.agg(F.avg((F.col("rss_product_id") == F.lit(top["rss_product_id"])).cast("double"))).first()[0]
    return float(acc or 0.0), float(base or 0.0)


def current_products(history: DataFrame, system: str) -> DataFrame:
    """Each trade's product from its current history version (smallest if several)."""
    cur = history.where(code_eq("src_system_cd", system) & code_eq("is_current_ind", "Y"))
    return cur.groupBy(F.col("rss_trade_id").alias("_ht")).agg(F.min("rss_product_id").alias("rss_product_id"))


def size_band(qty: Column) -> Column:
    """Order of magnitude of the absolute quantity; NULL for NULL or zero."""
    a = F.abs(qty.cast("double"))
    return F.when(a > 0, F.floor(F.log10(a)).cast("int"))


def peer_statistics(rows: DataFrame) -> DataFrame:
    """For each (book, product, size band): the median of ``_amt``, its spread and the number
    of peers, taken from the narrowest of these groups with enough peers: the group itself,
    all books, all products of that size, everything.

    Each row counts once for each width, in one partial aggregation.  The spread comes from
    the same quantiles as the median: their median absolute deviation, or the mean one
    where over half of the values are equal.
    """
    book, product, size = (F.col(c) for c in PEER_KEYS)
    nothing = [F.lit(None).cast(rows.schema[c].dataType) for c in PEER_KEYS]
    widths = [(book, product, size), (nothing[0], product, size), (nothing[0], nothing[1], size), tuple(nothing)]
    groups = [F.struct(F.lit(i).alias("width"), *[c.alias(k) for c, k in zip(w, PEER_KEYS)]) for i, w in enumerate(widths)]
    marks = [i / QUANTILES for i in range(QUANTILES + 1)]
    q, mid = F.col("_q"), QUANTILES // 2
    away = F.transform(q, lambda x: F.abs(x - q[mid]))
    mean = F.aggregate(away, F.lit(0.0), lambda total, x: total + x) / (QUANTILES + 1)
    stats = rows.where(F.col("_amt").isNotNull()).select("_amt", F.explode(F.array(*groups)).alias("_g")).groupBy("_g").agg(
        F.percentile_approx("_amt", marks, 10_000).alias("_q"), F.count(F.lit(1)).alias("n_peers")
    ).select("_g", "n_peers", q[mid].alias("group_median"), F.array_sort(away)[mid].alias("group_mad"), mean.alias("group_mean_ad"))
    stats = write_snapshot(stats, new_run_dir(rows.sparkSession, "peer_statistics") + "/groups")

    found = stats.where(F.col("_g.width") == 0).select(F.col("_g").alias("_own"), F.struct("*").alias("_s0"))
    for i, width in enumerate(groups[1:], 1):
        wider = stats.where(F.col("_g.width") == i).select(F.col("_g").alias(f"_g{i}"), F.struct("*").alias(f"_s{i}"))
        found = found.select("*", "_own.*").join(bounded_broadcast(wider), width == F.col(f"_g{i}")).drop("width", *PEER_KEYS)
    enough = [F.when(F.col(f"_s{i}.n_peers") >= MIN_PEERS, F.col(f"_s{i}")) for i in range(len(groups))]
    best = found.select("_own", F.coalesce(*enough, F.col(f"_s{len(groups) - 1}")).alias("_best"))
    return best.select("_own", F.col("_best._g.width").alias("peer_width"), "_best.n_peers", "_best.group_median",
                       "_best.group_mad", "_best.group_mean_ad")


def revenue_scores(batch: DataFrame, history: DataFrame, system: str = DEFAULT_PARAMS.system) -> DataFrame:
    """Every row with revenue and its distance from its peers' median, ``robust_z``."""
    rows = batch.withColumn("size_band", size_band(F.col("src_trade_qty")))
    rows = rows.join(current_products(history, system), F.col("rss_trade_sk") == F.col("_ht"), "left").drop("_ht")
    rows = rows.withColumn("_amt", F.col("src_revenue_grid_amt").cast("double")).where(F.col("_amt").isNotNull())
    own = F.struct(F.lit(0).alias("width"), *PEER_KEYS)
    scored = rows.join(bounded_broadcast(peer_statistics(rows.select("_amt", *PEER_KEYS))), own == F.col("_own"))
    away = F.col("_amt") - F.col("group_median")
    z = (F.when(F.col("group_mad") > 0, F.lit(_MAD_SCALE) * away / F.col("group_mad"))
         .when(F.col("group_mean_ad") > 0, F.lit(_MEAN_AD_SCALE) * away / F.col("group_mean_ad")).otherwise(0.0))
    return scored.withColumn("robust_z", z)


def revenue_outliers(batch: DataFrame, history: DataFrame, system: str = DEFAULT_PARAMS.system) -> DataFrame:
    """Rows whose revenue is far from that of trades in the same book, product and size band."""
    return revenue_scores(batch, history, system).where(F.abs(F.col("robust_z")) > OUTLIER_Z).select(
        "rss_trade_sk", "src_last_update_dt", *PEER_KEYS, "src_revenue_grid_amt", "group_median", "group_mad", "robust_z",
        "n_peers", "peer_width")


def detect_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean batch rows with anomalous grid revenue for their book, product and size."""
    lake = read_table(spark, data_dir, "lake_landing")
    batch = lake.where(code_eq("error_cd", "0") & code_eq("src_system_cd", DEFAULT_PARAMS.system))
    return revenue_outliers(batch, read_table(spark, data_dir, "trade_history"))
