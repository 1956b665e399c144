"""The batch pipeline of the load: landing rows to warehouse output rows.

``prepare`` keeps the clean rows of one system and fills the mapping
defaults; ``map_products`` assigns a product through a priority cascade;
``classify`` tags the channel category; ``label`` picks the pricing-rule arm;
``shape`` projects the warehouse layout and numbers the rows.  Each step adds
columns to the same frame, so Catalyst fuses the projections and the only
exchanges are the lookup joins.

Scale: the batch is the large side of every join.  All lookups except the
exception notes are reference-sized and reduced to one row per key first, so
Spark broadcasts them and the batch is never shuffled for them.  The note
lookup is keyed by trade and grows with the data; its latest-note step is a
partial aggregation plus a semi join (skew-safe), and the join to the batch is
a shuffle on the trade id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq, code_in, code_ne_or_null, trimmed
from ledgerloom.operators.ids import assign_ids, number_rows
from ledgerloom.operators.lookup import bounded_broadcast, flag_membership, lookup_effective
from ledgerloom.operators.relational import empty_like, latest_per_key
from ledgerloom.plans.channels import channel_lookups, classify
from ledgerloom.plans.org import scope_books
from ledgerloom.plans.params import DEFAULT_PARAMS, LoadParams
from ledgerloom.sources.snapshots import new_run_dir, write_snapshot
from ledgerloom.sources.tables import read_table, stage_landing

PREPARED_COLUMNS = [
    "rss_trade_sk", "src_trade_id", "src_last_update_dt", "src_trade_dt", "src_provider", "is_processed_trade",
    "src_num_dealers", "src_book_id", "src_product_id", "rss_product_id", "mapping_type", "src_risk_cd", "src_ccy_cd",
    "src_e_trade_ind", "trade_ind_category",
]

OUTPUT_COLUMNS = [
    "id", "rss_trade_sk", "src_trade_id", "src_last_update_dt", "src_trade_dt", "src_book_id", "src_product_id",
    "mapping_type", "rss_product_id", "src_e_trade_ind", "trade_ind_category", "src_risk_cd", "src_ccy_cd",
    "src_settlement_ccy", "src_legal_entity", "src_trade_qty", "src_revenue_grid_amt", "revenue_grid_amt_orig",
    "grid_info",
]

#: Columns of the whole output table: those of the load's rows and those that later pricing steps fill.
OUTPUT_TABLE_COLUMNS = """
id rss_trade_sk src_book_id src_ccy_cd src_settlement_ccy src_e_trade_ind extract_dt src_client_id src_client_nm
src_coverage_salesperson_id src_last_update_dt src_revenue_grid_amt src_security_id src_system_cd src_trade_id
src_trade_status_cd src_trade_type src_trade_dt src_trade_price_amt src_trade_qty src_legal_entity src_risk_cd error_cd
src_comment src_longnote_3 revenue_grid_amt_orig grid_info src_num_dealers haircut_multiplier haircut_value
position_multiplier position_value pre_repricing_adj_src_revenue_grid_amt pre_repricing_adj_grid_info
pre_repricing_adj_src_revenue_sp_markup_amt pre_repricing_adj_src_revenue_ni_amt pre_repricing_adj_src_trader_value
grid_after_haircut other_haircut_multiplier risk_code_multiplier_not_axe risk_code_multiplier_axe position_multiplier_axe
src_provider src_product_id mapping_type rss_product_id src_book_legal_entity trade_ind_category is_processed_trade
src_competitive_flag src_pre_num_dealers message_id src_gtm_trade_id src_is_processed_trade
""".split()

#: Types of the columns that the load adds; the others keep the landing's.
ADDED_COLUMNS = {
    **dict.fromkeys(["id", "rss_product_id"], "bigint"),
    **dict.fromkeys(["src_settlement_ccy", "grid_info", "pre_repricing_adj_grid_info", "src_product_id", "mapping_type",
                     "src_book_legal_entity", "trade_ind_category", "src_is_processed_trade"], "string"),
    **dict.fromkeys(["revenue_grid_amt_orig", "haircut_multiplier", "haircut_value", "position_multiplier", "position_value",
                     "pre_repricing_adj_src_revenue_grid_amt", "pre_repricing_adj_src_revenue_sp_markup_amt",
                     "pre_repricing_adj_src_revenue_ni_amt", "pre_repricing_adj_src_trader_value", "grid_after_haircut",
                     "other_haircut_multiplier", "risk_code_multiplier_not_axe", "risk_code_multiplier_axe",
                     "position_multiplier_axe"], "decimal(20,6)"),
}


def clean_rows(landing: DataFrame, system: str) -> DataFrame:
    """Error-free rows of one system (provider does not filter)."""
    return landing.where(code_eq("error_cd", "0") & code_eq("src_system_cd", system))


def counted_rows(landing: DataFrame, system: str, excluded_provider: str) -> DataFrame:
    """Clean rows whose provider is NULL or not the excluded one: the rows that restate history."""
    return clean_rows(landing, system).where(code_ne_or_null("src_provider", excluded_provider))


def prepare(landing: DataFrame, book: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """The working set: clean rows with mapping defaults, suspense-book override,
    filled risk and currency codes and voice tagging.  All landing columns are kept."""
    known = (
        book.where(code_eq("src_system_cd", params.system))
        .select(trimmed("src_book_id").alias("_known_book"))
        .distinct()
    )
    rows = clean_rows(landing, params.system)
    # rows outside a suspense book get a key of their own that matches no book, so that
    # a shuffled join spreads them instead of sending every NULL key to one task
    apart = F.concat(F.lit("\x00"), F.xxhash64("rss_trade_sk", "src_last_update_dt").cast("string"))
    override_key = F.when(code_in("src_book_id", params.suspense_books), trimmed("src_longnote_3")).otherwise(apart)
    joined = rows.withColumn("_override_key", override_key).join(
        known, F.col("_override_key") == F.col("_known_book"), "left"
    )
    prepared = joined.withColumns(
        {
            "src_product_id": F.substring("src_book_id", 1, params.product_id_width),
            "src_book_id": F.when(F.col("_known_book").isNotNull(), F.col("src_longnote_3")).otherwise(F.col("src_book_id")),
            "rss_product_id": F.lit(params.default_product_id).cast("bigint"),
            "mapping_type": F.lit(None).cast("string"),
            "src_risk_cd": F.coalesce(F.col("src_risk_cd"), F.lit("")),
            "src_ccy_cd": F.coalesce(F.col("src_instrument_ccy"), F.col("src_ccy_cd"), F.lit("")),
            "src_e_trade_ind": F.when(F.col("src_comment").startswith(params.voice_code), F.lit(params.voice_code))
            .otherwise(F.col("src_e_trade_ind")),
            "trade_ind_category": F.lit(" "),
        }
    )
    return prepared.drop("_override_key", "_known_book")


def latest_notes(exceptions: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """Latest non-blank override notes per trade (trimmed id); ties and repeats kept."""
    q = exceptions.where(
        code_eq("src_system_cd", params.system)
        & code_eq("exception_type", params.exception_type)
        & F.col("note").isNotNull()
        & (trimmed("note") != F.lit(""))
    ).withColumn("src_trade_id", trimmed("src_trade_id"))
    return latest_per_key(q, ["src_trade_id"], "src_last_update_dt")


def plain_xref(xref: DataFrame, system: str) -> DataFrame:
    return xref.where(code_eq("xref_kind", "PLAIN") & code_eq("src_system_cd", system))


def dated_xref(xref: DataFrame, system: str) -> DataFrame:
    return xref.where(code_eq("xref_kind", "DATED") & code_eq("src_system_cd", system))


def structured_product_id(product: DataFrame, name: str) -> int | None:
    """Smallest id of the products carrying ``name`` (trailing blanks ignored)."""
    row = product.where(code_eq("product_nm", name)).agg(F.min("rss_product_id").alias("m")).first()
    return None if row is None else row["m"]


def map_products_frame(
    prepared: DataFrame,
    scope: DataFrame,
    exceptions: DataFrame,
    xref: DataFrame,
    product: DataFrame,
    params: LoadParams = DEFAULT_PARAMS,
    book: DataFrame | None = None,
) -> DataFrame:
    """Assign ``rss_product_id`` / ``mapping_type`` / ``src_product_id`` by the
    first matching rule: structured-book scope ('BDR'), the trade's latest
    exception note in the plain cross-reference ('NOTE'), the dated
    cross-reference on the trade date, the plain cross-reference on the book,
    else the default product.  Adds boolean ``_m_bdr``, ``_m_note``,
    ``_m_dated``, ``_m_plain`` (each rule's own match) for the run metrics.  ``book`` is the
    table that ``scope`` is taken from, which bounds its size."""
    sid = structured_product_id(product, params.structured_product_name)
    book_key = trimmed("src_book_id")
    flagged = flag_membership(prepared, scope.select(trimmed("src_book_id").alias("_sb")), book_key, "_sb", "_m_bdr", book)

    plain = plain_xref(xref, params.system).select(
        trimmed("src_sys_product_id").alias("_xk"), F.col("rss_product_id").alias("_xp")
    )
    notes = latest_notes(exceptions, params).select(F.col("src_trade_id").alias("_nt"), "note")
    note_best = (
        notes.join(plain, trimmed("note") == F.col("_xk"), "inner")
        .groupBy("_nt")
        .agg(F.min(F.struct(F.col("_xp").alias("p"), F.col("note").alias("n"))).alias("_nb"))
    )
    # one row per trade with a mapped latest note: broadcast when its size allows, else a shuffle join on the trade
    with_note = flagged.join(bounded_broadcast(note_best, bound_by=exceptions), trimmed("src_trade_id") == F.col("_nt"),
                             "left")

    dated = dated_xref(xref, params.system).select(
        trimmed("src_sys_product_id").alias("_dk"), "start_dt", "end_dt", "rss_product_id"
    ).withColumnRenamed("rss_product_id", "_dp")
    with_dated = lookup_effective(with_note, book_key, "src_trade_dt", dated, "_dk", "start_dt", "end_dt", "_dp",
                                  "_dated_product")

    plain_best = plain.groupBy(F.col("_xk").alias("_pk")).agg(F.min("_xp").alias("_plain_product"))
    with_plain = with_dated.join(bounded_broadcast(plain_best, bound_by=xref), book_key == F.col("_pk"), "left")

    bdr, note_hit = F.col("_m_bdr"), F.col("_nb").isNotNull()
    dated_hit, plain_hit = F.col("_dated_product").isNotNull(), F.col("_plain_product").isNotNull()
    mapped = with_plain.withColumns(
        {
            "rss_product_id": F.when(bdr, F.lit(sid).cast("bigint"))
            .when(note_hit, F.col("_nb.p"))
            .when(dated_hit, F.col("_dated_product"))
            .when(plain_hit, F.col("_plain_product"))
            .otherwise(F.col("rss_product_id")),
            "mapping_type": F.when(bdr, F.lit("BDR")).when(note_hit, F.lit("NOTE")).otherwise(F.col("mapping_type")),
            "src_product_id": F.when(~bdr & note_hit, F.col("_nb.n")).otherwise(F.col("src_product_id")),
            "_m_note": note_hit,
            "_m_dated": dated_hit,
            "_m_plain": plain_hit,
        }
    )
    return mapped.drop("_nt", "_nb", "_pk", "_dated_product", "_plain_product")


def product_roots(product: DataFrame) -> tuple[int | None, int | None]:
    """Smallest and largest id of the depth-1 products."""
    row = product.where(F.col("product_hierarchy_depth") == 1).agg(
        F.min("rss_product_id").alias("lo"), F.max("rss_product_id").alias("hi")
    ).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def label(batch: DataFrame, product: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """Add ``grid_info``: the first pricing-rule arm the row meets, else NULL."""
    hy_root, c_root = product_roots(product)
    roots = product.select(F.col("rss_product_id").alias("_lp"), F.col("rss_product_lvl1_id").alias("_l1")).distinct()
    j = batch.join(bounded_broadcast(roots), F.col("rss_product_id") == F.col("_lp"), "left")
    in_hy = F.coalesce(F.col("_l1") == F.lit(hy_root), F.lit(False))
    in_c = F.coalesce(F.col("_l1") == F.lit(c_root), F.lit(False))
    risk_ok = F.coalesce(code_in("src_risk_cd", ["A", "AE", "SA"]), F.lit(False))
    listed = F.coalesce(code_in("src_book_id", params.listed_books), F.lit(False))
    eur_gbp = F.coalesce(code_in("src_ccy_cd", ["EUR", "GBP"]), F.lit(False))
    usd = F.coalesce(code_eq("src_ccy_cd", "USD"), F.lit(False))
    arm1 = F.coalesce(code_eq("src_risk_cd", "B"), F.lit(False))
    arm2 = (
        (F.col("src_trade_dt") >= F.lit(params.arm2_cutover))
        & risk_ok
        & F.coalesce(code_eq("src_e_trade_ind", params.voice_code), F.lit(False))
        & ((listed & eur_gbp) | (in_hy & usd))
    )
    dealers = F.coalesce(F.col("src_num_dealers"), F.lit(0))
    arm3 = (
        (F.col("src_trade_dt") >= F.lit(params.arm3_cutover))
        & risk_ok
        & F.coalesce(trimmed("trade_ind_category") != F.lit("V"), F.lit(True))
        & (listed | (in_c & eur_gbp))
        & ~dealers.between(1, 5)
    )
    a1, a2, a3 = params.labels
    info = F.when(arm1, F.lit(a1)).when(F.coalesce(arm2, F.lit(False)), F.lit(a2)).when(
        F.coalesce(arm3, F.lit(False)), F.lit(a3)
    )
    return j.withColumn("grid_info", info.cast("string")).drop("_lp", "_l1")


def warehouse_rows(batch: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """The warehouse output layout, not numbered yet."""
    recode = (
        F.coalesce(code_eq("src_risk_cd", "NR"), F.lit(False))
        & (F.col("src_trade_dt") >= F.lit(params.risk_recode_cutover))
        & F.coalesce(F.col("src_comment").startswith(params.risk_recode_prefix), F.lit(False))
    )
    cpty = F.coalesce(code_eq("src_provider", params.cpty_entity_provider), F.lit(False))
    return batch.select(
        *[c for c in batch.columns if c == "id"], "rss_trade_sk", "src_trade_id", "src_last_update_dt", "src_trade_dt", "src_book_id", "src_product_id",
        "mapping_type", "rss_product_id", "src_e_trade_ind", "trade_ind_category",
        F.when(recode, F.lit("NR-INVALID")).otherwise(F.col("src_risk_cd")).alias("src_risk_cd"),
        "src_ccy_cd",
        F.col("src_ccy_cd").alias("src_settlement_ccy"),
        F.when(cpty, F.col("src_cpty_legal_entity")).otherwise(F.col("src_legal_entity")).alias("src_legal_entity"),
        F.coalesce(F.col("src_trade_qty"), F.lit(0).cast("decimal(20,6)")).alias("src_trade_qty"),
        F.lit(0).cast("decimal(20,6)").alias("src_revenue_grid_amt"),
        F.col("src_revenue_grid_amt").alias("revenue_grid_amt_orig"),
        "grid_info",
    )


def shape(batch: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """The warehouse output layout with a dense ``id`` 1..n.  Rows of :func:`working_rows`
    keep the id they have; others are written once to be numbered."""
    rows = warehouse_rows(batch, params)
    return (rows if "id" in rows.columns else assign_ids(rows)).select(*OUTPUT_COLUMNS)


def stage_batch(landing: DataFrame, path: str, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """Write the landing as the run's batch.  The rows that the load transforms (``in_load``)
    get files of their own."""
    in_load = code_eq("error_cd", "0") & code_eq("src_system_cd", params.system)
    return write_snapshot(landing.withColumn("in_load", F.coalesce(in_load, F.lit(False))), path, partition_by=["in_load"])


def working_rows(staged: DataFrame) -> DataFrame:
    """The rows of a staged batch that the load transforms, with the dense ``id`` of their output
    row.  No step adds or drops rows after this, so the output is written only once."""
    return number_rows(staged.where("in_load"))


class BatchInputs:
    """The reference tables the batch pipeline reads, loaded lazily once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.book = read_table(spark, data_dir, "book")
        self.org_unit = read_table(spark, data_dir, "org_unit")
        self.product = read_table(spark, data_dir, "product")
        self.exceptions = read_table(spark, data_dir, "trade_exception")
        self.xref = read_table(spark, data_dir, "product_xref")
        self.echannel = read_table(spark, data_dir, "echannel")


def processed(batch: DataFrame, inputs: BatchInputs, params: LoadParams = DEFAULT_PARAMS, stage: str = "label") -> DataFrame:
    """Run the pipeline on a staged landing batch up to ``stage``
    ('prepare', 'map', 'classify' or 'label')."""
    df = prepare(batch, inputs.book, params)
    if stage == "prepare":
        return df
    scope = scope_books(inputs.book, inputs.org_unit, params.system, params.scope_roots, params.scope_level,
                        params.excluded_book_prefix)
    df = map_products_frame(df, scope, inputs.exceptions, inputs.xref, inputs.product, params, inputs.book)
    if stage == "map":
        return df
    lookups = channel_lookups(inputs.echannel, params.system, params.excluded_channels, params.fallback_voice_channel)
    df = classify(df, lookups, channel_table=inputs.echannel)
    if stage == "classify":
        return df
    return label(df, inputs.product, params)


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_landing(spark, data_dir, "DLAKE")


def prepare_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working set of the standard run."""
    return processed(_lake(spark, data_dir), BatchInputs(spark, data_dir), stage="prepare").select(*PREPARED_COLUMNS)


def map_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product mapping of every working-set row."""
    df = processed(_lake(spark, data_dir), BatchInputs(spark, data_dir), stage="map")
    return df.select("rss_trade_sk", "src_last_update_dt", "src_book_id", "src_product_id", "mapping_type", "rss_product_id")


def classify_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel category of every working-set row."""
    df = processed(_lake(spark, data_dir), BatchInputs(spark, data_dir), stage="classify")
    return df.select("rss_trade_sk", "src_last_update_dt", "src_e_trade_ind", "is_processed_trade", "trade_ind_category")


def label_pricing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pricing-rule label of every working-set row."""
    df = processed(_lake(spark, data_dir), BatchInputs(spark, data_dir), stage="label")
    return df.select("rss_trade_sk", "src_last_update_dt", "grid_info")


def shape_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse output rows of the standard run."""
    return shape(processed(_lake(spark, data_dir), BatchInputs(spark, data_dir)))


def unmapped_books_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose rows fall through every mapping rule to the default product."""
    df = processed(_lake(spark, data_dir), BatchInputs(spark, data_dir), stage="map")
    fell = df.where(F.col("mapping_type").isNull() & (F.col("rss_product_id") == 1) & ~F.col("_m_dated") & ~F.col("_m_plain"))
    return fell.groupBy("src_book_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("rss_trade_sk").alias("n_trades"),
        F.min("src_trade_dt").alias("first_trade_dt"),
        F.max("src_trade_dt").alias("last_trade_dt"),
    )


# Reference SQL (DuckDB).  The mapping cascade is written as correlated
# subqueries evaluated per row, the way the sequential updates read, rather
# than as the reduced-lookup joins of the Spark plan.

_PREPARED_CTE = """
kb AS (SELECT DISTINCT rtrim(src_book_id) AS b FROM book WHERE rtrim(src_system_cd) = 'MAIN'),
prep AS (
  SELECT l.*,
    CASE WHEN rtrim(l.src_book_id) IN ('SUSP0001', 'SUSP0002', 'SUSP0003', 'SUSP0004')
          AND rtrim(l.src_longnote_3) IN (SELECT b FROM kb) THEN l.src_longnote_3 ELSE l.src_book_id END AS p_book_id,
    substr(l.src_book_id, 1, 40) AS p_product_id,
    coalesce(l.src_risk_cd, '') AS p_risk_cd,
    coalesce(l.src_instrument_ccy, l.src_ccy_cd, '') AS p_ccy_cd,
    CASE WHEN starts_with(l.src_comment, 'VCE') THEN 'VCE' ELSE l.src_e_trade_ind END AS p_channel
  FROM lake_landing l WHERE rtrim(l.error_cd) = '0' AND rtrim(l.src_system_cd) = 'MAIN')
"""

PREPARE_BATCH_SQL = f"""
WITH {_PREPARED_CTE}
SELECT rss_trade_sk, src_trade_id, src_last_update_dt, src_trade_dt, src_provider, is_processed_trade, src_num_dealers,
       p_book_id AS src_book_id, p_product_id AS src_product_id, 1::BIGINT AS rss_product_id,
       NULL::VARCHAR AS mapping_type, p_risk_cd AS src_risk_cd, p_ccy_cd AS src_ccy_cd,
       p_channel AS src_e_trade_ind, ' ' AS trade_ind_category
FROM prep
"""

_SCOPE = """SELECT DISTINCT b.src_book_id FROM book b
WHERE rtrim(b.src_system_cd) = 'MAIN' AND NOT starts_with(b.src_book_id, 'ZZ')
  AND EXISTS (SELECT 1 FROM org_unit t JOIN org_unit m ON t.parent_unit_id = m.unit_id
              JOIN org_unit r ON m.parent_unit_id = r.unit_id
              WHERE t.unit_id = b.transit_number AND r.unit_id IN (71001, 71002, 71003) AND r.rollup_level = 7)"""

MAPPED_CTE = f"""
{_PREPARED_CTE},
scope AS (SELECT DISTINCT rtrim(src_book_id) AS b FROM ({_SCOPE})),
q AS (SELECT rtrim(src_trade_id) AS t, note, src_last_update_dt FROM trade_exception
      WHERE rtrim(src_system_cd) = 'MAIN' AND rtrim(exception_type) = 'PRODUCT OVERRIDE'
        AND note IS NOT NULL AND rtrim(note) <> ''),
lat AS (SELECT * FROM q WHERE src_last_update_dt = (SELECT max(q2.src_last_update_dt) FROM q q2 WHERE q2.t = q.t)),
px AS (SELECT rtrim(src_sys_product_id) AS k, rss_product_id FROM product_xref
       WHERE rtrim(xref_kind) = 'PLAIN' AND rtrim(src_system_cd) = 'MAIN'),
dx AS (SELECT rtrim(src_sys_product_id) AS k, rss_product_id, start_dt, end_dt FROM product_xref
       WHERE rtrim(xref_kind) = 'DATED' AND rtrim(src_system_cd) = 'MAIN'),
nm AS (SELECT lat.t, min(struct_pack(p := px.rss_product_id, n := lat.note)) AS best
       FROM lat JOIN px ON rtrim(lat.note) = px.k GROUP BY lat.t),
mapped AS (
  SELECT prep.*,
    coalesce(rtrim(prep.p_book_id) IN (SELECT b FROM scope), false) AS m_bdr,
    nm.t IS NOT NULL AS m_note,
    (SELECT min(dx.rss_product_id) FROM dx WHERE dx.k = rtrim(prep.p_book_id)
        AND dx.start_dt <= prep.src_trade_dt AND prep.src_trade_dt < dx.end_dt) AS dated_pid,
    (SELECT min(px.rss_product_id) FROM px WHERE px.k = rtrim(prep.p_book_id)) AS plain_pid,
    nm.best AS note_best
  FROM prep LEFT JOIN nm ON nm.t = rtrim(prep.src_trade_id)),
mapped2 AS (
  SELECT mapped.*,
    CASE WHEN m_bdr THEN (SELECT min(rss_product_id) FROM product WHERE rtrim(product_nm) = 'Structured Notes')
         WHEN m_note THEN note_best.p ELSE coalesce(dated_pid, plain_pid, 1) END AS m_product_id,
    CASE WHEN m_bdr THEN 'BDR' WHEN m_note THEN 'NOTE' END AS m_type,
    CASE WHEN NOT m_bdr AND m_note THEN note_best.n ELSE p_product_id END AS m_src_product_id
  FROM mapped)
"""

MAP_PRODUCTS_SQL = f"""
WITH {MAPPED_CTE}
SELECT rss_trade_sk, src_last_update_dt, p_book_id AS src_book_id, m_src_product_id AS src_product_id,
       m_type AS mapping_type, m_product_id AS rss_product_id
FROM mapped2
"""

_LOOKUPS = """
SELECT 'V' AS category, src_e_trade_ind, NULL::VARCHAR AS processed_trade FROM v
UNION SELECT 'V', 'VCE', NULL WHERE NOT EXISTS (SELECT 1 FROM v WHERE rtrim(src_e_trade_ind) = 'VCE')
UNION SELECT 'V', src_e_trade_ind, 'Y' FROM e WHERE rtrim(processed_trade) = 'Y'
UNION SELECT 'E', src_e_trade_ind, 'N' FROM e
UNION SELECT 'E', src_e_trade_ind, 'Y' FROM e WHERE rtrim(processed_trade) = 'N'
"""

CLASSIFIED_CTE = f"""
{MAPPED_CTE},
ch AS (SELECT * FROM echannel WHERE rtrim(src_system_cd) = 'MAIN'),
e AS (SELECT * FROM ch WHERE rtrim(e_trade_ind_category) IN ('Electronic (Sales)', 'Electronic (Trade Desk)')
      AND rtrim(src_e_trade_ind) NOT IN ('XDA', 'XDB')),
v AS (SELECT * FROM ch WHERE rtrim(e_trade_ind_category) = 'Voice'),
lk AS ({_LOOKUPS}),
classified AS (
  SELECT mapped2.*,
    CASE WHEN EXISTS (SELECT 1 FROM lk WHERE lk.category = 'E' AND rtrim(lk.src_e_trade_ind) = rtrim(mapped2.p_channel)
                      AND rtrim(lk.processed_trade) = rtrim(mapped2.is_processed_trade)) THEN 'E'
         WHEN EXISTS (SELECT 1 FROM lk WHERE lk.category = 'V' AND rtrim(lk.src_e_trade_ind) = rtrim(mapped2.p_channel)
                      AND (lk.processed_trade IS NULL OR rtrim(lk.processed_trade) = rtrim(mapped2.is_processed_trade)))
              THEN 'V' ELSE ' ' END AS c_category
  FROM mapped2)
"""

CLASSIFY_CHANNEL_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT rss_trade_sk, src_last_update_dt, p_channel AS src_e_trade_ind, is_processed_trade, c_category AS trade_ind_category
FROM classified
"""

_LABELED_CTE = f"""
{CLASSIFIED_CTE},
roots AS (SELECT min(rss_product_id) AS lo, max(rss_product_id) AS hi FROM product WHERE product_hierarchy_depth = 1),
labeled AS (
  SELECT c.*,
    CASE WHEN rtrim(c.p_risk_cd) = 'B' THEN 'ARM1'
         WHEN c.src_trade_dt >= DATE '2024-07-01' AND rtrim(c.p_risk_cd) IN ('A', 'AE', 'SA') AND rtrim(c.p_channel) = 'VCE'
              AND ((rtrim(c.p_book_id) IN ('CRDHY001', 'CRDHY002') AND rtrim(c.p_ccy_cd) IN ('EUR', 'GBP'))
                   OR (rtrim(c.p_ccy_cd) = 'USD' AND EXISTS (SELECT 1 FROM product x, roots
                        WHERE x.rss_product_id = c.m_product_id AND x.rss_product_lvl1_id = roots.lo))) THEN 'ARM2'
         WHEN c.src_trade_dt >= DATE '2025-01-01' AND rtrim(c.p_risk_cd) IN ('A', 'AE', 'SA') AND rtrim(c.c_category) <> 'V'
              AND (rtrim(c.p_book_id) IN ('CRDHY001', 'CRDHY002')
                   OR (rtrim(c.p_ccy_cd) IN ('EUR', 'GBP') AND EXISTS (SELECT 1 FROM product x, roots
                        WHERE x.rss_product_id = c.m_product_id AND x.rss_product_lvl1_id = roots.hi)))
              AND coalesce(c.src_num_dealers, 0) NOT BETWEEN 1 AND 5 THEN 'ARM3' END AS grid_info
  FROM classified c)
"""

LABEL_PRICING_RULES_SQL = f"""
WITH {_LABELED_CTE}
SELECT rss_trade_sk, src_last_update_dt, grid_info FROM labeled
"""

#: The output rows without their id (ids are dense but their order is open).
SHAPE_OUTPUT_WITHOUT_ID_SQL = f"""
WITH {_LABELED_CTE}
SELECT rss_trade_sk, src_trade_id, src_last_update_dt, src_trade_dt, p_book_id AS src_book_id,
  m_src_product_id AS src_product_id, m_type AS mapping_type, m_product_id AS rss_product_id,
  p_channel AS src_e_trade_ind, c_category AS trade_ind_category,
  CASE WHEN rtrim(p_risk_cd) = 'NR' AND src_trade_dt >= DATE '2024-01-01' AND starts_with(src_comment, 'RVW')
       THEN 'NR-INVALID' ELSE p_risk_cd END AS src_risk_cd,
  p_ccy_cd AS src_ccy_cd, p_ccy_cd AS src_settlement_ccy,
  CASE WHEN rtrim(src_provider) = 'DLAKE' THEN src_cpty_legal_entity ELSE src_legal_entity END AS src_legal_entity,
  coalesce(src_trade_qty, 0)::DECIMAL(20,6) AS src_trade_qty, 0::DECIMAL(20,6) AS src_revenue_grid_amt,
  src_revenue_grid_amt AS revenue_grid_amt_orig, grid_info
FROM labeled
"""

UNMAPPED_BOOKS_REPORT_SQL = f"""
WITH {MAPPED_CTE}
SELECT p_book_id AS src_book_id, count(*) AS n_rows, count(DISTINCT rss_trade_sk) AS n_trades,
       min(src_trade_dt) AS first_trade_dt, max(src_trade_dt) AS last_trade_dt
FROM mapped2 WHERE m_type IS NULL AND m_product_id = 1 AND dated_pid IS NULL AND plain_pid IS NULL
GROUP BY p_book_id
"""


def empty_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load's output table as written before any row is loaded: no rows, and
    the columns and types that every loaded row must fit."""
    landing = empty_like(_lake(spark, data_dir))
    table = landing.select(*[F.lit(None).cast(ADDED_COLUMNS[c]).alias(c) if c in ADDED_COLUMNS else F.col(c)
                             for c in OUTPUT_TABLE_COLUMNS])
    return write_snapshot(table, new_run_dir(spark, "empty_output") + "/output")
