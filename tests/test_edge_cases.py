"""Hand-worked cases at the boundaries of each model and analysis."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans import categories as cat
from marketlens.plans import orders as om
from marketlens.plans import quality as dq
from marketlens.plans import repurchase as rep
from marketlens.plans import reviews as rev
from marketlens.plans import sellers as sel
from marketlens.plans import users as um
from marketlens.plans.catalog import Models

from rawdata import customer, line, order, payment, raw, review


def obt_of(r):
    return om.orders_obt(r.orders, r.customers, r.lines, r.payments, r.reviews)


def test_delivery_status_boundaries(spark):
    est = "2022-01-15 00:00:00"
    r = raw(spark,
            shop_orders=[
                order("o1", "c1", "2022-01-01 00:00:00", delivered="2022-01-15 00:00:00", estimated=est),
                order("o2", "c1", "2022-01-01 00:00:00", delivered="2022-01-15 00:00:01", estimated=est),
                order("o3", "c1", "2022-01-01 00:00:00", delivered="2022-01-18 00:00:00", estimated=est),
                order("o4", "c1", "2022-01-01 00:00:00", delivered="2022-01-18 00:00:01", estimated=est),
                order("o5", "c1", "2022-01-01 00:00:00", delivered="2022-01-18 00:00:01", estimated=None),
                order("o6", "c1", "2022-01-01 00:00:00", status="shipped"),
                order("o7", "c1", "2022-01-01 00:00:00", delivered=None),
                order("o8", "c1", "2022-01-01 00:00:00", status="Delivered"),
            ],
            shop_customers=[customer("c1", "u1")])
    got = {x["order_id"]: (x["delivery_status"], x["delay_days"]) for x in obt_of(r).collect()}
    assert set(got) == {"o1", "o2", "o3", "o4", "o5"}
    assert got["o1"] == ("OnTime", 0.0)
    assert got["o2"][0] == "Late_Small"
    assert got["o3"] == ("Late_Small", 3.0)
    assert got["o4"][0] == "Late_Severe"
    assert got["o5"] == ("Late_Severe", None)


def test_wide_table_basket_payments_and_reviews(spark):
    r = raw(spark,
            shop_orders=[order("o1", "c1", "2018-01-07 12:00:00"), order("o2", "c9", "2018-01-08 12:00:00"),
                         order("o3", "c1", "2018-01-09 12:00:00")],
            shop_customers=[customer("c1", "u1")],
            order_lines=[line("o1", 1, "10.00", seller="s1", freight="2.00"),
                         line("o1", 2, "20.00", seller="s2", freight="3.00"),
                         line("o2", 1, "12.75", freight="1.00")],
            order_payments=[payment("o1", "5.00", "voucher", 1), payment("o1", "5.00", "voucher", 2),
                            payment("o1", "25.00", "credit_card", 3), payment("o3", "9.99", None)],
            order_reviews=[review("o1", 5, "r1"), review("o1", 2, "r2")])
    rows = {x["order_id"]: x for x in obt_of(r).collect()}
    o1 = rows["o1"]
    assert (o1["items_cnt"], o1["sellers_cnt"]) == (2, 2)
    assert (o1["items_value"], o1["freight_value"], o1["gmv"]) == (Decimal("30.00"), Decimal("5.00"), Decimal("35.00"))
    assert o1["payment_method"] == "credit_card+voucher" and o1["is_voucher_user"] == 1
    assert o1["freight_ratio"] == pytest.approx(1 / 7) and o1["avg_item_price"] == pytest.approx(17.5)
    assert (o1["review_score"], o1["has_review"]) == (2, 1)
    assert (o1["purchase_month"], o1["purchase_dow"]) == ("2018-01", 7)
    # Lines but no payment: gmv 0, ratio 0, no average, unknown method; unknown buyer kept.
    o2 = rows["o2"]
    assert (o2["gmv"], o2["freight_ratio"], o2["avg_item_price"], o2["payment_method"]) == (
        Decimal("0.00"), 0.0, None, "unknown")
    assert o2["user_id"] is None and o2["price" if False else "items_value"] == Decimal("12.75")
    # Payment (of unknown type) but no lines: no items, ratio and average NULL.
    o3 = rows["o3"]
    assert (o3["items_cnt"], o3["freight_ratio"], o3["avg_item_price"]) == (0, None, None)
    assert o3["payment_method"] == "unknown" and o3["has_review"] == 0


def test_first_order_tie_break_and_categories(spark):
    r = raw(spark,
            shop_orders=[order("b", "c1", "2022-01-01 10:00:00"), order("a", "c1", "2022-01-01 10:00:00")],
            shop_customers=[customer("c1", "u1")],
            order_lines=[line("a", 1, "1.00", product="p1"), line("a", 2, "1.00", product="p2"),
                         line("a", 3, "1.00", product="p3"), line("b", 1, "1.00", product="p1")],
            products=[{"product_id": "p1", "product_category_name": "cama"},
                      {"product_id": "p2", "product_category_name": "cama"},
                      {"product_id": "p3", "product_category_name": "Cama "}],
            category_names=[{"product_category_name": "cama", "product_category_name_english": "bed"}])
    m = Models(r)
    assert [tuple(x) for x in m.first_order.select("user_id", "first_order_id").collect()] == [("u1", "a")]
    cats = sorted(tuple(x) for x in m.first_categories.collect())
    assert cats == [("u1", "bed"), ("u1", "unknown")]


def _metrics(spark, orders, customers, payments):
    r = raw(spark, shop_orders=orders, shop_customers=customers, order_payments=payments)
    return {x["user_id"]: x for x in um.user_metrics(obt_of(r)).collect()}


@pytest.mark.parametrize("second_day, repurchased, value_90", [(0, 0, 20), (90, 1, 20), (91, 0, 10)])
def test_repurchase_window_by_date(spark, second_day, repurchased, value_90):
    first = dt.date(2022, 1, 1)
    second = first + dt.timedelta(days=second_day)
    orders = [order("o1", "c1", f"{first} 23:00:00"), order("o2", "c2", f"{second} 08:00:00"),
              order("o9", "c9", "2023-06-01 00:00:00")]
    customers = [customer("c1", "u1"), customer("c2", "u1"), customer("c9", "u9")]
    payments = [payment("o1", "10.00"), payment("o2", "10.00")]
    u1 = _metrics(spark, orders, customers, payments)["u1"]
    assert u1["eligible_repurchase_90d"] == 1
    assert u1["repurchase_within_90d"] == repurchased
    assert float(u1["monetary_90d"]) == value_90
    assert u1["frequency"] == 2 and float(u1["monetary_long"]) == 20


def test_censoring_and_null_buyer(spark):
    orders = [order("o1", "c1", "2022-01-01 10:00:00"), order("o2", "c2", "2022-01-02 10:00:00"),
              order("o3", "cx", "2021-06-01 10:00:00"), order("o9", "c9", "2022-04-01 09:00:00")]
    customers = [customer("c1", "u1"), customer("c2", "u2"), customer("c9", "u9")]
    payments = [payment("o3", "10.00")]
    got = _metrics(spark, orders, customers, payments)
    assert got["u1"]["eligible_repurchase_90d"] == 1 and got["u1"]["repurchase_within_90d"] == 0
    assert got["u2"]["eligible_repurchase_90d"] == 0 and got["u2"]["repurchase_within_90d"] is None
    nobody = got[None]
    assert nobody["primary_state"] is None and nobody["repurchase_within_90d"] == 0
    assert float(nobody["monetary_90d"]) == 0 and float(nobody["monetary_long"]) == 10


def test_primary_state_skips_missing_state(spark):
    orders = [order("o1", "c1", "2022-01-01 10:00:00"), order("o2", "c2", "2022-02-01 10:00:00")]
    customers = [customer("c1", "u1", "SP"), customer("c2", "u1", None)]
    assert _metrics(spark, orders, customers, [])["u1"]["primary_state"] == "SP"


def test_recency_scores(spark):
    days = [1, 30, 31, 90, 91, 180, 181, 365, 366]
    latest = dt.date(2023, 1, 1)
    rows = [(f"u{i}", latest - dt.timedelta(days=d - 1), 1) for i, d in enumerate(days)]
    metrics = spark.createDataFrame(rows, "user_id string, last_order_date date, frequency bigint")
    got = {r["user_id"]: r["r_score"] for r in um.recency_frequency_scores(metrics).collect()}
    assert [got[f"u{i}"] for i in range(len(days))] == [5, 5, 4, 4, 3, 3, 2, 2, 1]


def test_quintiles_split_ties_by_user(spark):
    rows = [(f"u{i}", Decimal("10.00")) for i in range(7)]
    df = spark.createDataFrame(rows, "user_id string, monetary decimal(38,2)")
    got = {r["user_id"]: r["m_score"] for r in um.value_quintiles(df, {"monetary": "m_score"}).collect()}
    assert [got[f"u{i}"] for i in range(7)] == [1, 1, 2, 2, 3, 4, 5]


def test_quintiles_equal_builtin_ntile(spark):
    from pyspark.sql import Window
    rows = [(None if i == 3 else f"u{i:03d}", Decimal(str((i * 37) % 11))) for i in range(53)]
    df = spark.createDataFrame(rows, "user_id string, monetary decimal(38,2)")
    ours = um.value_quintiles(df, {"monetary": "m_score"}, num_partitions=4)
    builtin = df.withColumn("m_score", F.ntile(5).over(
        Window.orderBy(F.col("monetary").asc(), F.col("user_id").asc_nulls_last())))
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, builtin.collect()), key=str)


def test_spearman_example(spark):
    pairs = spark.createDataFrame([(0.0, 5.0), (0.0, 5.0), (1.0, 3.0), (2.0, 1.0)], "x double, y double")
    row = rev.spearman(pairs).first()
    assert row["n_pairs"] == 4 and row["spearman"] == pytest.approx(-1.0)


def test_auc_example_and_roc_points(spark):
    scored = spark.createDataFrame([("a", 0, 0.1), ("b", 0, 0.5), ("c", 1, 0.5), ("d", 1, 0.9)],
                                   "order_id string, bad_review int, probability double")
    row = rev.bad_review_roc_auc(scored).first()
    assert (row["positives"], row["negatives"]) == (2, 2) and row["auc"] == pytest.approx(0.875)
    curve = sorted(tuple(r) for r in rev.bad_review_roc_curve(scored).collect())
    assert curve == [(0.1, 1.0, 1.0), (0.5, 0.5, 1.0), (0.9, 0.0, 0.5)]


def test_welch_example(spark):
    rows = [("u%d" % i, 1, 0 if x <= 3 else 1, float(x), "SP") for i, x in enumerate([1, 2, 3, 4, 5, 6])]
    rfm = spark.createDataFrame(rows, "user_id string, eligible_repurchase_90d int, repurchase_within_90d int, "
                                      "avg_delay_days double, primary_state string")
    row = rep.welch_delay_test(rfm).first()
    assert row["t"] == pytest.approx(-3.674235, abs=1e-6)
    assert row["df"] == pytest.approx(4.0)
    assert row["p_value"] == pytest.approx(0.021312, abs=1e-6)
    assert row["significant"] is True
    by_state = rep.welch_delay_test_by_state(rfm).first()
    assert by_state["primary_state"] == "SP" and by_state["p_value"] == pytest.approx(0.021312, abs=1e-6)


def test_welch_degenerate_groups_are_null(spark):
    rows = [("u1", 1, 0, 1.0, "SP"), ("u2", 1, 1, 2.0, "SP"), ("u3", 1, 1, 2.0, "SP")]
    rfm = spark.createDataFrame(rows, "user_id string, eligible_repurchase_90d int, repurchase_within_90d int, "
                                      "avg_delay_days double, primary_state string")
    row = rep.welch_delay_test(rfm).first()
    assert row["n_churned"] == 1 and row["t"] is None and row["p_value"] is None and row["significant"] is None


def test_hook_screen_keeps_strictly_more_than_min_users(spark):
    pool_rows = [(f"a{i}", "small", 1 if i < 10 else 0) for i in range(500)]
    pool_rows += [(f"b{i}", "large", 1 if i < 5 else 0) for i in range(501)]
    pool = spark.createDataFrame(pool_rows, "user_id string, category string, repurchased int")
    rfm = spark.createDataFrame([("x", 1, 1)], "user_id string, eligible_repurchase_90d int, repurchase_within_90d int")
    got = cat.hook_category_screen(pool, rfm).collect()
    assert [r["category"] for r in got] == ["large"]
    assert got[0]["baseline_rate"] == 1.0 and got[0]["rank"] == 1


def test_sla_breach_counts_missing_limit_as_compliant(spark):
    r = raw(spark,
            shop_orders=[order("o1", "c1", "2022-01-01 10:00:00", carrier="2022-01-05 00:00:00")],
            shop_customers=[customer("c1", "u1")],
            order_lines=[line("o1", 1, "1.00", limit="2022-01-04 23:59:59"),
                         line("o1", 2, "1.00", limit="2022-01-05 00:00:00"),
                         line("o1", 3, "1.00", limit=None)],
            sellers=[{"seller_id": "s1", "seller_state": "SP"}])
    audit = sel.sla_breach_items(r.lines, obt_of(r))
    assert sorted(x["is_sla_breach"] for x in audit.collect()) == [0, 0, 1]
    stats = sel.seller_stats(audit, r.sellers).first()
    assert stats["order_volume"] == 1 and stats["sla_breach_rate"] == pytest.approx(1 / 3)


def test_segments_volume_median_and_missing_state(spark):
    rows = [
        ("s_low", 30, Decimal("1000.00"), 0.9, "SP"),   # volume 30: excluded
        ("s_a", 31, Decimal("100.00"), 0.50, "SP"),     # slow, small -> Bad
        ("s_b", 40, Decimal("200.00"), 0.10, "SP"),     # median price -> not large
        ("s_c", 50, Decimal("300.00"), 0.10, "SP"),     # large -> Good
        ("s_d", 60, Decimal("50.00"), 0.99, None),      # no state: never slow
        ("s_e", 70, Decimal("400.00"), 0.10, "SP"),     # large -> Good
    ]
    stats = spark.createDataFrame(rows, "seller_id string, order_volume bigint, price decimal(28,2), "
                                        "sla_breach_rate double, seller_state string")
    seg = {r["seller_id"]: r["segment"] for r in sel.seller_segments(sel.seller_performance_gap(stats)).collect()}
    assert seg == {"s_a": "Bad", "s_b": "Standard", "s_c": "Good", "s_d": "Standard", "s_e": "Good"}


def test_roi_example(spark):
    exposure = spark.createDataFrame([(Decimal("263811.44"),)], "exposure decimal(38,2)")
    grid = {(r["recovery"], r["margin"]): r["saved_profit"] for r in sel.roi_sensitivity(exposure).collect()}
    assert len(grid) == 18
    assert grid[(0.10, 0.15)] == pytest.approx(3957.1716)


def test_quality_counters_fire_on_faults(spark):
    r = raw(spark,
            shop_orders=[order("o1", "c1", "2022-01-01 10:00:00"), order("o1", "c1", "2022-01-01 10:00:00"),
                         order("o2", "c2", "2022-01-02 10:00:00"), order("o3", "cx", "2022-01-03 10:00:00")],
            shop_customers=[customer("c1", "u1"), customer("c2", "u2")],
            order_reviews=[review("o2", 6)],
            order_payments=[payment("o1", "5.00"), payment("o2", "7.00"), payment("zz", "1.00")])
    obt = obt_of(r)
    rep_row = dq.dq_obt_report(obt, r.orders, r.payments).first()
    assert rep_row["duplicate_orders"] == 1
    assert rep_row["invalid_review_score_domain"] == 1
    assert rep_row["null_users"] == 1
    assert rep_row["obt_rows"] == rep_row["raw_rows"] == 4
    assert float(rep_row["obt_gmv"]) == 17.0 and float(rep_row["raw_gmv"]) == 12.0
    # A first-order table pointing at the wrong order trips the definition checks.
    first = spark.createDataFrame([("u1", "o1", dt.datetime(2022, 1, 1, 10)), ("u2", "o1", dt.datetime(2022, 1, 1, 10))],
                                  "user_id string, first_order_id string, first_purchase_ts timestamp_ntz")
    cats = spark.createDataFrame([("u1", "bed"), ("u1", "bed"), ("u7", None)], "user_id string, category string")
    f = dq.dq_first_order_report(obt, first, cats).first()
    assert f["first_order_not_min_purchase_ts"] == 1
    assert f["first_order_fk_mismatch"] == 2
    assert f["first_order_tie_break_mismatch"] == 1
    assert f["first_order_categories_duplicate_pairs"] == 1
    assert f["first_order_categories_null_required"] == 1
    assert f["first_order_categories_orphan_users"] == 1
    assert f["users_missing_first_order_categories"] == 1
    gate = {g["check"]: g["passed"] for g in dq.dq_gate(dq.dq_obt_report(obt, r.orders, r.payments),
                                                      dq.dq_first_order_report(obt, first, cats)).collect()}
    assert len(gate) == 22 and gate["obt_rows"] and not gate["obt_gmv"] and not gate["duplicate_orders"]


def test_raw_profile_lists_columns_of_empty_tables(spark):
    r = raw(spark, shop_orders=[order("o1", "c1", "2022-01-01 10:00:00"), order("o1", "c1", "2022-01-01 10:00:00")])
    rows = {(x["table_name"], x["column_name"]): x for x in dq.raw_table_profile(r).collect()}
    assert rows[("shop_orders", "order_id")]["rows"] == 2
    assert rows[("shop_orders", "order_id")]["distinct_values"] == 1
    assert rows[("shop_orders", "order_approved_at")]["nulls"] == 2
    assert rows[("shop_orders", "order_id")]["duplicate_rows"] == 1
    empty = rows[("sellers", "seller_state")]
    assert (empty["rows"], empty["nulls"], empty["distinct_values"], empty["duplicate_rows"]) == (0, 0, 0, 0)


def test_every_obt_counter_fires_on_a_corrupted_wide_table(spark):
    # A hand-made, deliberately inconsistent wide table (made up for the test).
    schema = ("user_id string, order_id string, purchase_ts timestamp_ntz, delay_days double, "
              "delivery_status string, gmv decimal(28,2), review_score int, has_review int")
    ts = dt.datetime(2022, 1, 1, 10)
    rows = [
        ("u1", "o1", ts, -1.0, "OnTime", Decimal("1.00"), 5, 1),      # consistent
        ("u2", "o2", ts, 2.0, "OnTime", Decimal("1.00"), 4, 1),       # on time but late
        ("u3", "o3", ts, -2.0, "Late_Small", Decimal("1.00"), 3, 1),  # late but early
        ("u4", "o4", ts, None, "Late_Severe", Decimal("1.00"), None, 1),  # no delay; reviewed, no score
        ("u5", "o5", ts, -1.0, "OnTime", Decimal("1.00"), 2, 0),      # score without review flag
        ("u6", "o6", ts, -1.0, "OnTime", Decimal("1.00"), None, 7),   # flag outside 0/1
    ]
    obt = spark.createDataFrame(rows, schema)
    orders = raw(spark).orders
    payments = raw(spark).payments
    r = dq.dq_obt_report(obt, orders, payments).first()
    assert r["ontime_but_positive_delay"] == 1
    assert r["late_but_non_positive_delay"] == 1
    assert r["null_delays"] == 1
    assert r["has_review_mismatch"] == 2
    assert r["invalid_has_review"] == 1
    assert r["duplicate_orders"] == 0 and r["null_users"] == 0


def test_first_order_counters_fire_on_corrupted_first_orders(spark):
    ts = dt.datetime(2022, 1, 1, 10)
    obt = spark.createDataFrame([("u1", "o1", ts), ("u2", "o2", ts)],
                                "user_id string, order_id string, purchase_ts timestamp_ntz")
    # Made-up faulty first-order rows: a repeated buyer, a missing order, a NULL field.
    first = spark.createDataFrame(
        [("u1", "o1", ts), ("u1", "o1", ts), ("u2", "zz", ts), ("u3", "o2", None)],
        "user_id string, first_order_id string, first_purchase_ts timestamp_ntz")
    cats = spark.createDataFrame([("u1", "bed"), ("u2", "bath"), ("u3", "toys")], "user_id string, category string")
    r = dq.dq_first_order_report(obt, first, cats).first()
    assert r["obt_users"] == 2
    assert (r["first_order_rows"], r["first_order_users"], r["first_order_duplicate_users"]) == (4, 3, 1)
    assert r["first_order_missing_in_obt"] == 1
    assert r["first_order_null_required"] == 1
    # u2 points at "zz": its own earliest order is o2, so the tie-break check fires.
    assert r["first_order_tie_break_mismatch"] == 1
    # u3's order o2 belongs to u2 and has a different time: one mismatching pair.
    assert r["first_order_fk_mismatch"] == 1
    assert r["users_missing_first_order_categories"] == 0


def test_first_order_report_moves_the_wide_table_by_buyer_and_by_order_alone(spark):
    ts = dt.datetime(2022, 1, 1, 10)
    obt = spark.createDataFrame(
        [("u1", "o0", None), ("u1", None, ts), ("u1", "o2", ts), ("u1", "o1", ts), ("u2", "o3", None), (None, "o4", ts)],
        "user_id string, order_id string, purchase_ts timestamp_ntz")
    first = spark.createDataFrame([("u1", "o1", ts), ("u2", "o3", None), (None, "o4", ts)],
                                  "user_id string, first_order_id string, first_purchase_ts timestamp_ntz")
    report = dq.dq_first_order_report(obt, first, spark.createDataFrame([("u1", "bed")], "user_id string, category string"))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", report._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("purchase_ts" in k for k in keys)
    # Orders without a time or an id are first only where a buyer has no other.
    r = report.first()
    assert (r["obt_users"], r["first_order_not_min_purchase_ts"], r["first_order_tie_break_mismatch"], r["first_order_fk_mismatch"]) == (2, 0, 0, 0)
