"""Every job that has reference SQL returns exactly what the SQL states,
on the sf0.01 tables and on the small tables with nulls and repeated keys."""

from __future__ import annotations

import pytest

from marketlens.plans import analysis_sql as A
from marketlens.plans import approx, catalog, categories, delivery, kpis, quality, repurchase, reviews, scorecard, sellers
from marketlens.plans import models_sql as M
from marketlens.plans import quality_sql as Q

from compare import assert_same
from model_rows import first_order_report, model_rows, order_report

CASES = {
    "overdue_order_watchlist": (delivery.run_overdue_order_watchlist, A.OVERDUE_ORDER_WATCHLIST_SQL),
    "late_cause_split": (delivery.run_late_cause_split, A.LATE_CAUSE_SPLIT_SQL),
    "second_order_categories": (categories.run_second_order_categories, A.SECOND_ORDER_CATEGORIES_SQL),
    "repurchase_time_curve": (repurchase.run_repurchase_time_curve, A.REPURCHASE_TIME_CURVE_SQL),
    "seller_governance_followup": (sellers.run_seller_governance_followup, A.SELLER_GOVERNANCE_FOLLOWUP_SQL),
    "orders_obt": (catalog.run_build_orders_obt, "SELECT * FROM obt"),
    "items_atomic": (catalog.run_build_items_atomic, "SELECT * FROM items"),
    "user_first_order": (catalog.run_build_user_first_order, "SELECT * FROM first_order"),
    "first_order_categories": (catalog.run_build_first_order_categories, "SELECT * FROM first_categories"),
    "user_metrics": (catalog.run_build_user_metrics, "SELECT * FROM metrics"),
    "user_rfm": (catalog.run_build_user_rfm, "SELECT * FROM rfm"),
    "order_item_rollup": (catalog.run_order_item_rollup, M.ORDER_ITEM_ROLLUP_SQL),
    "order_payment_rollup": (catalog.run_order_payment_rollup, M.ORDER_PAYMENT_ROLLUP_SQL),
    "order_review_rollup": (catalog.run_order_review_rollup, M.ORDER_REVIEW_ROLLUP_SQL),
    "dq_user_metrics_rows": (quality.run_dq_user_metrics_rows, Q.DQ_USER_METRICS_ROWS_SQL),
    "raw_table_profile": (quality.run_raw_table_profile, Q.RAW_TABLE_PROFILE_SQL),
    "order_status_funnel": (quality.run_order_status_funnel, Q.ORDER_STATUS_FUNNEL_SQL),
    "describe_order_metrics": (reviews.run_describe_order_metrics, A.DESCRIBE_ORDER_METRICS_SQL),
    "describe_user_metrics": (reviews.run_describe_user_metrics, A.DESCRIBE_USER_METRICS_SQL),
    "review_coverage": (reviews.run_review_coverage, A.REVIEW_COVERAGE_SQL),
    "delay_review_pearson": (reviews.run_delay_review_pearson, A.DELAY_REVIEW_PEARSON_SQL),
    "delay_review_spearman": (reviews.run_delay_review_spearman, A.DELAY_REVIEW_SPEARMAN_SQL),
    "review_by_delivery_status": (reviews.run_review_by_delivery_status, A.REVIEW_BY_DELIVERY_STATUS_SQL),
    "bad_review_dataset": (reviews.run_bad_review_dataset, A.BAD_REVIEW_DATASET_SQL),
    "bad_review_design_matrix": (reviews.run_bad_review_design_matrix, A.BAD_REVIEW_DESIGN_MATRIX_SQL),
    "repurchase_rate": (repurchase.run_repurchase_rate, A.REPURCHASE_RATE_SQL),
    "ltv_comparison": (repurchase.run_ltv_comparison, A.LTV_COMPARISON_SQL),
    "top_states": (repurchase.run_top_states_by_eligible_users, A.TOP_STATES_SQL),
    "first_order_pool": (categories.run_first_order_pool, A.FIRST_ORDER_POOL_SQL),
    "repurchaser_top_categories": (categories.run_repurchaser_top_categories, A.REPURCHASER_TOP_CATEGORIES_SQL),
    "hook_sample_check": (categories.run_hook_sample_check, A.HOOK_SAMPLE_CHECK_SQL),
    "hook_category_screen": (categories.run_hook_category_screen, A.HOOK_CATEGORY_SCREEN_SQL),
    "entry_category_ltv": (categories.run_entry_category_ltv, A.ENTRY_CATEGORY_LTV_SQL),
    "sla_breach_items": (sellers.run_sla_breach_items, A.SLA_BREACH_ITEMS_SQL),
    "seller_stats": (sellers.run_seller_stats, A.SELLER_STATS_SQL),
    "seller_performance_gap": (sellers.run_seller_performance_gap, A.SELLER_PERFORMANCE_GAP_SQL),
    "seller_segments": (sellers.run_seller_segments, A.SELLER_SEGMENTS_SQL),
    "breach_concentration": (sellers.run_breach_concentration, A.BREACH_CONCENTRATION_SQL),
    "segment_summary": (sellers.run_segment_summary, A.SEGMENT_SUMMARY_SQL),
    "risk_exposure": (sellers.run_risk_exposure, A.RISK_EXPOSURE_SQL),
    "roi_sensitivity": (sellers.run_roi_sensitivity, A.ROI_SENSITIVITY_SQL),
    "seller_breach_trend": (sellers.run_seller_breach_trend, A.SELLER_BREACH_TREND_SQL),
    "monthly_order_kpis": (kpis.run_monthly_order_kpis, A.MONTHLY_ORDER_KPIS_SQL),
    "state_delivery_kpis": (kpis.run_state_delivery_kpis, A.STATE_DELIVERY_KPIS_SQL),
    "category_performance": (kpis.run_category_performance, A.CATEGORY_PERFORMANCE_SQL),
    "seller_review_profile": (kpis.run_seller_review_profile, A.SELLER_REVIEW_PROFILE_SQL),
    "cohort_repurchase_by_month": (kpis.run_cohort_repurchase_by_month, A.COHORT_REPURCHASE_BY_MONTH_SQL),
    "rfm_segment_matrix": (kpis.run_rfm_segment_matrix, A.RFM_SEGMENT_MATRIX_SQL),
    "payment_method_mix": (kpis.run_payment_method_mix, A.PAYMENT_METHOD_MIX_SQL),
    "route_delivery_kpis": (kpis.run_route_delivery_kpis, A.ROUTE_DELIVERY_KPIS_SQL),
    "review_lag_profile": (kpis.run_review_lag_profile, A.REVIEW_LAG_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_dir, duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_dir), duck, sql)


ODD_CASES = ["orders_obt", "items_atomic", "user_first_order", "first_order_categories", "user_rfm",
             "raw_table_profile", "seller_segments",
             "describe_order_metrics", "delay_review_spearman", "entry_category_ltv", "review_lag_profile",
             "route_delivery_kpis", "overdue_order_watchlist", "late_cause_split", "second_order_categories",
             "repurchase_time_curve", "seller_governance_followup"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_quality_reports_and_gate(spark, request, folder):
    folder = request.getfixturevalue(folder)
    first = quality.run_dq_first_order_report(spark, folder).first().asDict()
    expected = model_rows(folder)
    assert first == first_order_report(expected)
    orders = quality.run_dq_obt_report(spark, folder).first().asDict()
    assert orders == order_report(folder, expected["obt"])
    counts = first | orders
    expected = {"obt_rows": "raw_rows", "obt_gmv": "raw_gmv", "first_order_rows": "obt_users", "first_order_users": "obt_users"}
    gate = {r["check"]: r for r in quality.run_dq_gate(spark, folder).collect()}
    assert set(gate) == set(counts) - {"raw_rows", "raw_gmv", "obt_users"}
    for name, row in gate.items():
        wanted = counts[expected[name]] if name in expected else 0
        assert (row["observed"], row["expected"], row["passed"]) == (counts[name], wanted, counts[name] == wanted)


def test_approx_delay_quantiles_within_rank_error(spark, sf_dir, duck):
    got = {r["delivery_status"]: r for r in approx.run_approx_delay_quantiles(spark, sf_dir).collect()}
    values = duck.execute("SELECT delivery_status, delay_days FROM obt WHERE delay_days IS NOT NULL").fetchall()
    by_status: dict = {}
    for status, v in values:
        by_status.setdefault(status, []).append(v)
    for status, vals in by_status.items():
        n = len(vals)
        row = got[status]
        assert row["n"] == n
        previous = float("-inf")
        for q, name in ((0.10, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = row[name]
            assert v in vals
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n
            assert v >= previous
            previous = v


def test_approx_category_buyers_close_and_exact_when_small(spark, sf_dir, duck):
    got = {r["category"]: r for r in approx.run_approx_category_buyers(spark, sf_dir).collect()}
    exact = duck.execute("WITH lines AS (SELECT coalesce(category, 'unknown') AS category, order_id FROM items) "
                         "SELECT l.category, count(*), count(DISTINCT o.user_id) "
                         "FROM lines l JOIN (SELECT DISTINCT order_id, user_id FROM obt) o "
                         "ON l.order_id = o.order_id GROUP BY l.category").fetchall()
    assert len(got) == len(exact)
    for category, lines, buyers in exact:
        assert got[category]["lines"] == lines
        if buyers < 100:
            assert got[category]["approx_buyers"] == buyers
        else:
            assert abs(got[category]["approx_buyers"] - buyers) <= 0.05 * buyers


def test_approx_category_price_quantiles_within_rank_error(spark, sf_dir, duck):
    got = approx.run_approx_category_price_quantiles(spark, sf_dir).collect()
    rows = duck.execute("SELECT coalesce(category, 'unknown'), CAST(price AS DOUBLE) FROM items").fetchall()
    by_cat: dict = {}
    for c, p in rows:
        by_cat.setdefault(c, []).append(p)
    assert {r["category"] for r in got} == set(by_cat)
    for r in got:
        vals = by_cat[r["category"]]
        n = len(vals)
        assert r["lines"] == n
        for q, v in ((0.5, float(r["p50"])), (0.9, float(r["p90"]))):
            assert sum(1 for x in vals if x < v) <= (q + 0.01) * n
            assert sum(1 for x in vals if x <= v) >= (q - 0.01) * n
        assert r["p50"] <= r["p90"]


def test_scorecard_repeats_the_single_figures(spark, sf_dir):
    found = {r.metric: r.value for r in scorecard.run_headline_scorecard(spark, sf_dir).collect()}
    assert len(found) == 14
    assert found["review_coverage"] == reviews.run_review_coverage(spark, sf_dir).first().coverage
    assert found["repurchase_rate_90d"] == repurchase.run_repurchase_rate(spark, sf_dir).first().repurchase_rate
    exposure = sellers.run_risk_exposure(spark, sf_dir).first()
    assert (found["bad_sellers"], found["bad_seller_exposure"]) == (exposure.bad_sellers, float(exposure.exposure))


def test_value_gate_passes_sound_models_and_names_faults(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = quality.run_user_value_gate(spark, folder).collect()
        assert len(rows) == 9 and all(r.passed for r in rows), rows
    m = catalog.kept_models(spark, sf_dir)
    bad = m.rfm.selectExpr("* except (m_score)", "6 as m_score")
    failed = {r["check"] for r in quality.user_value_gate(m.obt, m.metrics.selectExpr("* except (monetary_90d)", "monetary_long + 1 as monetary_90d"), bad)
              .where("not passed").collect()}
    assert failed == {"value_windows", "score_domain"}
