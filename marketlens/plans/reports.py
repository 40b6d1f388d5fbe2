"""Whole analysis runs that write every result, and the end-to-end refresh.

Models are materialised once (``ModelStore``) and every analysis step reads
the stored tables, so no step rebuilds the wide table from raw rows.  Each
result is written as its own Parquet table; the run returns one row per
result with its stored row count and location.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path, shared_dir
from ..sources.csv import read_raw_csv
from ..sources.ingest import (
    MULTI_LINE_TABLES,
    MissingRawFiles,
    checked_identifier,
    export_path,
    ingest_dataset,
    missing_exports,
    read_catalog_table,
    write_catalog_table,
)
from ..sources.raw import RAW_TABLES, RawTables
from ..sources.store import MODEL_ORDER, ModelStore, NamedModelStore
from . import categories as cat
from . import quality as dq
from . import repurchase as rep
from . import reviews as rev
from . import sellers as sel
from .catalog import model_store


class ReportWriter:
    def __init__(self, spark: SparkSession, out_dir: str, report: str):
        self.spark, self.out_dir, self.report = spark, out_dir.rstrip("/"), report
        self.rows: list[tuple[str, str, int, str]] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(self.out_dir, self.report, name)
        df.write.mode("overwrite").parquet(path)
        stored = self.spark.read.parquet(path)
        self.rows.append((self.report, name, stored.count(), path))
        return stored

    def summary(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, "report string, result string, rows bigint, path string")


def _models(spark: SparkSession, data_dir: str, out_dir: str) -> ModelStore:
    store = ModelStore(spark, os.path.join(out_dir, "models"))
    store.materialize(RawTables(spark, data_dir))
    return store


def review_delay_report(store: ModelStore, out_dir: str) -> DataFrame:
    """Describe orders, coverage, correlations, scores by status, the
    bad-review model, odds ratios, scoring and evaluation."""
    w = ReportWriter(store.spark, out_dir, "review_delay")
    obt = store.read("orders_obt", require_rows=True)
    w.write("describe_order_metrics", rev.describe_order_metrics(obt))
    w.write("review_coverage", rev.review_coverage(obt))
    w.write("delay_review_pearson", rev.delay_review_pearson(obt))
    w.write("delay_review_spearman", rev.delay_review_spearman(obt))
    w.write("review_by_delivery_status", rev.review_by_delivery_status(obt))
    design = w.write("bad_review_design_matrix",
                     rev.bad_review_design_matrix(rev.bad_review_dataset(obt)))
    fit = w.write("fit_bad_review_logit", rev.fit_bad_review_logit(design))
    w.write("bad_review_odds_ratios", rev.bad_review_odds_ratios(fit))
    scored = w.write("score_bad_review", rev.score_bad_review(design, fit))
    w.write("bad_review_roc_auc", rev.bad_review_roc_auc(scored))
    w.write("bad_review_classification_report", rev.bad_review_classification_report(scored))
    w.write("bad_review_roc_curve", rev.bad_review_roc_curve(scored))
    return w.summary()


def repurchase_diagnosis_report(store: ModelStore, out_dir: str) -> DataFrame:
    """Rate, value comparison and sample, Welch tests, top states, bootstrap."""
    w = ReportWriter(store.spark, out_dir, "repurchase_diagnosis")
    rfm = store.read("user_rfm", require_rows=True)
    w.write("repurchase_rate", rep.repurchase_rate(rfm))
    w.write("ltv_comparison", rep.ltv_comparison(rfm))
    w.write("ltv_sample", rep.ltv_sample(rfm))
    w.write("welch_delay_test", rep.welch_delay_test(rfm))
    w.write("welch_delay_test_by_state", rep.welch_delay_test_by_state(rfm))
    w.write("top_states_by_eligible_users", rep.top_states(rfm))
    w.write("state_delay_bootstrap_ci", rep.state_delay_bootstrap_ci(rfm))
    return w.summary()


def seller_hook_report(store: ModelStore, raw: RawTables, out_dir: str) -> DataFrame:
    """Category pool, top categories, sample check and screen; breaches,
    seller segments, concentration, exposure and the sensitivity grid."""
    w = ReportWriter(store.spark, out_dir, "seller_hook")
    rfm = store.read("user_rfm", require_rows=True)
    pool = w.write("first_order_pool", cat.first_order_pool(store.read("user_first_order_categories"), rfm))
    top = w.write("repurchaser_top_categories", cat.repurchaser_top_categories(pool))
    w.write("hook_sample_check", cat.hook_sample_check(top))
    w.write("hook_category_screen", cat.hook_category_screen(pool, rfm))
    audit = w.write("sla_breach_items", sel.sla_breach_items(raw.lines, store.read("orders_obt")))
    segments = w.write("seller_segments", sel.seller_segments(
        sel.seller_performance_gap(sel.seller_stats(audit, raw.sellers))))
    w.write("breach_concentration", sel.breach_concentration(segments))
    w.write("segment_summary", sel.segment_summary(segments))
    exposure = w.write("risk_exposure", sel.risk_exposure(segments))
    w.write("roi_sensitivity", sel.roi_sensitivity(exposure))
    return w.summary()


def quality_gate(store: ModelStore, raw: RawTables, out_dir: str, near_zero: float = 0,
                 gmv_tolerance: float = 0) -> DataFrame:
    """Both quality reports and the gate, written; warns on failed checks."""
    w = ReportWriter(store.spark, out_dir, "quality")
    obt = store.read("orders_obt")
    first = store.read("user_first_order")
    cats = store.read("user_first_order_categories")
    obt_report = w.write("dq_obt_report", dq.dq_obt_report(obt, raw.orders, raw.payments))
    first_report = w.write("dq_first_order_report", dq.dq_first_order_report(obt, first, cats))
    w.write("dq_user_metrics_rows", dq.dq_user_metrics_rows(obt, store.read("user_metrics")))
    gate = w.write("dq_gate", dq.dq_gate(obt_report, first_report, near_zero, gmv_tolerance))
    failed = [r["check"] for r in gate.filter("NOT passed").select("check").collect()]
    if failed:
        warnings.warn("quality checks failed: " + ", ".join(failed))
    return w.summary()


def refresh_all(spark: SparkSession, exports_dir: str, work_dir: str) -> DataFrame:
    """Ingest the raw exports, rebuild the models, run the checks and gate,
    then the three analysis runs; one summary row per written result."""
    raw_dir = os.path.join(work_dir, "raw")
    loaded = ingest_dataset(spark, exports_dir, raw_dir)
    raw = RawTables(spark, raw_dir)
    store = ModelStore(spark, os.path.join(work_dir, "models"))
    models = store.materialize(raw)
    parts = [
        loaded.selectExpr("'ingest' AS report", "`table` AS result", "rows", "'' AS path"),
        models.selectExpr("'models' AS report", "model AS result", "rows", "'' AS path"),
        quality_gate(store, raw, work_dir),
        review_delay_report(store, work_dir),
        repurchase_diagnosis_report(store, work_dir),
        seller_hook_report(store, raw, work_dir),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_named_tables(spark: SparkSession, exports_dir: str, raw_schema: str = "raw", analysis_schema: str = "analysis") -> DataFrame:
    """Load the eight exports into named tables, build the six models from those into named tables, and list all 14.

    Unsafe schema names and missing files are refused before anything is written.
    Each table replaces its earlier version whole; other tables in the schemas stay.
    """
    for schema in (raw_schema, analysis_schema):
        checked_identifier(schema)
    missing = missing_exports(spark, exports_dir)
    if missing:
        raise MissingRawFiles("missing raw export files: " + ", ".join(missing))
    for name in RAW_TABLES:
        write_catalog_table(read_raw_csv(spark, export_path(exports_dir, name), multi_line=name in MULTI_LINE_TABLES), raw_schema, name)
    raw = RawTables.from_frames(spark, **{t: read_catalog_table(spark, raw_schema, t) for t in RAW_TABLES})
    NamedModelStore(spark, analysis_schema).materialize(raw)
    held = [(schema, t, read_catalog_table(spark, schema, t)) for schema, names in ((raw_schema, RAW_TABLES), (analysis_schema, MODEL_ORDER)) for t in names]
    return spark.createDataFrame([(schema, t, df.count(), len(df.columns)) for schema, t, df in held],
                                 "schema_name string, table_name string, rows bigint, columns int")


def _out_dir(spark: SparkSession, name: str) -> str:
    shared_dir(spark)
    return scratch_path(spark, name)


def run_materialize_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and store the six models, by default as a new version of the data set's
    models in the shared folder; one row per model with its rows."""
    store = ModelStore(spark, out_dir) if out_dir else model_store(spark, data_dir)
    return store.materialize(RawTables(spark, data_dir))


def run_review_delay_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The delivery-and-review analysis run."""
    out_dir = out_dir or _out_dir(spark, "review-delay")
    return review_delay_report(_models(spark, data_dir, out_dir), out_dir)


def run_repurchase_diagnosis_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The repurchase diagnosis run."""
    out_dir = out_dir or _out_dir(spark, "repurchase")
    return repurchase_diagnosis_report(_models(spark, data_dir, out_dir), out_dir)


def run_seller_hook_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The entry-category and seller governance run."""
    out_dir = out_dir or _out_dir(spark, "seller-hook")
    return seller_hook_report(_models(spark, data_dir, out_dir), RawTables(spark, data_dir), out_dir)
