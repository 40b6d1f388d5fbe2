"""Statistics checked against independent numpy / brute-force computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.ranking import global_row_number, running_total
from marketlens.plans import repurchase as rep
from marketlens.plans import reviews as rev


def _design_frame(spark, x: np.ndarray, y: np.ndarray, names):
    rows = [(f"o{i}", int(y[i]), [1.0] + [float(v) for v in x[i]], list(names)) for i in range(len(y))]
    return spark.createDataFrame(rows, "order_id string, bad_review int, features array<double>, "
                                       "feature_names array<string>")


def _newton(x: np.ndarray, y: np.ndarray):
    xd = np.column_stack([np.ones(len(y)), x])
    beta = np.zeros(xd.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xd @ beta))
        grad = xd.T @ (y - p)
        info = xd.T @ (xd * (p * (1 - p))[:, None])
        step = np.linalg.solve(info, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-xd @ beta))
    cov = np.linalg.inv(xd.T @ (xd * (p * (1 - p))[:, None]))
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    return beta, np.sqrt(np.diag(cov)), ll


def test_logit_matches_newton_fit(spark):
    rng = np.random.default_rng(7)
    n = 3000
    x = np.column_stack([rng.normal(size=n), rng.normal(size=n), (rng.random(n) < 0.3).astype(float)])
    eta = -1.0 + 0.8 * x[:, 0] - 0.5 * x[:, 1] + 0.7 * x[:, 2]
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    names = ["const", "a", "b", "payment_method_x"]
    fit = rev.fit_bad_review_logit(_design_frame(spark, x, y, names))
    got = {r["term"]: r for r in fit.collect()}
    beta, se, ll = _newton(x, y)
    for i, name in enumerate(names):
        assert got[name]["coef"] == pytest.approx(beta[i], rel=1e-6, abs=1e-8)
        assert got[name]["std_err"] == pytest.approx(se[i], rel=1e-4)
        z = beta[i] / se[i]
        assert got[name]["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-4, abs=1e-12)
    assert got["const"]["log_likelihood"] == pytest.approx(ll, rel=1e-8)
    p = y.mean()
    null_ll = n * (p * math.log(p) + (1 - p) * math.log(1 - p))
    assert got["const"]["pseudo_r2"] == pytest.approx(1 - ll / null_ll, rel=1e-6)
    odds = rev.bad_review_odds_ratios(fit).collect()
    assert [r["rank"] for r in odds] == [1, 2, 3, 4]
    assert all(r["ci_low"] <= r["odds_ratio"] <= r["ci_high"] for r in odds)
    scored = rev.score_bad_review(_design_frame(spark, x, y, names), fit)
    probs = np.array([r["probability"] for r in scored.orderBy(F.col("order_id").substr(2, 10).cast("int")).collect()])
    expected = 1 / (1 + np.exp(-(np.column_stack([np.ones(n), x]) @ beta)))
    assert np.allclose(probs, expected, atol=1e-6)


def test_separated_levels_give_no_rows(spark):
    rng = np.random.default_rng(3)
    n = 200
    x = np.column_stack([rng.normal(size=n), (np.arange(n) < 5).astype(float)])
    y = (rng.random(n) < 0.3).astype(int)
    y[:5] = 0  # the level with five rows never has a bad review
    with pytest.warns(UserWarning, match="no finite maximum"):
        fit = rev.fit_bad_review_logit(_design_frame(spark, x, y, ["const", "a", "payment_method_rare"]))
    assert fit.count() == 0


def test_auc_and_roc_match_brute_force(spark):
    rng = np.random.default_rng(11)
    n = 400
    labels = (rng.random(n) < 0.3).astype(int)
    probs = np.round(rng.random(n) * 20) / 20  # many ties
    scored = spark.createDataFrame([(f"o{i}", int(labels[i]), float(probs[i])) for i in range(n)],
                                   "order_id string, bad_review int, probability double")
    pos, neg = probs[labels == 1], probs[labels == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert rev.bad_review_roc_auc(scored).first()["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    curve = {r["threshold"]: (r["fpr"], r["tpr"]) for r in rev.bad_review_roc_curve(scored).collect()}
    for t in np.unique(probs):
        assert curve[float(t)] == pytest.approx((np.mean(neg >= t), np.mean(pos >= t)))


def test_classification_report_matches_counts(spark):
    rows = [("a", 1, 0.9, 1), ("b", 1, 0.2, 0), ("c", 0, 0.7, 1), ("d", 0, 0.1, 0), ("e", 0, 0.3, 0)]
    scored = spark.createDataFrame(rows, "order_id string, bad_review int, probability double, predicted int")
    rep = {r["label"]: r for r in rev.bad_review_classification_report(scored).collect()}
    assert rep["1"]["precision"] == pytest.approx(0.5) and rep["1"]["recall"] == pytest.approx(0.5)
    assert rep["0"]["precision"] == pytest.approx(2 / 3) and rep["0"]["recall"] == pytest.approx(2 / 3)
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["accuracy"]["precision"] is None
    assert rep["macro avg"]["f1"] == pytest.approx((0.5 + 2 / 3) / 2)
    assert rep["weighted avg"]["recall"] == pytest.approx((0.5 * 2 + 2 / 3 * 3) / 5)
    assert rep["weighted avg"]["support"] == 5


def test_spearman_matches_numpy_ranks(spark):
    rng = np.random.default_rng(5)
    x = np.maximum(rng.normal(size=500), 0).round(1)
    y = rng.integers(1, 6, size=500).astype(float)
    pairs = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")

    def mid(v):
        order = np.argsort(v, kind="mergesort")
        ranks = np.empty(len(v))
        ranks[order] = np.arange(1, len(v) + 1)
        for u in np.unique(v):
            ranks[v == u] = ranks[v == u].mean()
        return ranks

    expected = np.corrcoef(mid(x), mid(y))[0, 1]
    assert rev.spearman(pairs).first()["spearman"] == pytest.approx(expected, rel=1e-9)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(9)
    rows = [("a" if i % 3 else "b", float(v)) for i, v in enumerate(rng.normal(size=301).round(2))]
    rows += [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.9], num_partitions=5).collect()}
    for g in ("a", "b"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.9, "p90")):
            assert got[g][name] == pytest.approx(np.quantile(vals, q), rel=1e-12)


def test_global_row_number_and_running_total(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 3).alias("w"))
    numbered = global_row_number(df, [F.col("k").asc()], "rn", num_partitions=7)
    assert sorted((r["k"], r["rn"]) for r in numbered.collect()) == [(k, k + 1) for k in range(1000)]
    cum = running_total(df, [F.col("k").asc()], ["w"], num_partitions=7).collect()
    weights = {r["k"]: r["w"] for r in df.collect()}
    running = 0
    expected = {}
    for k in range(1000):
        running += weights[k]
        expected[k] = running
    assert all(r["w_cum"] == expected[r["k"]] for r in cum)


def test_positions_and_totals_hold_when_branches_need_other_columns(spark):
    rows = spark.range(0, 300_000, 1, 6).select(((F.col("id") * 7919) % 300_007).alias("k"), (F.col("id") % 5).alias("w"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    numbered = global_row_number(rows, [F.col("k").asc()], "rn", num_partitions=9)
    assert numbered.agg(F.count_distinct("rn"), F.min("rn"), F.max("rn")).first()[:] == (300_000, 1, 300_000)
    assert numbered.agg(F.count_distinct("payload")).first()[0] == 300_000


def test_auc_of_many_distinct_scores_is_exact_and_repeatable(spark):
    rng = np.random.default_rng(3)
    n = 120_000
    label, score = rng.integers(0, 2, n), rng.permutation(n) / n
    score[label == 1] = np.sqrt(score[label == 1])
    place = np.empty(n)
    _, inverse, counts = np.unique(score, return_inverse=True, return_counts=True)
    place = (np.cumsum(counts) - (counts - 1) / 2)[inverse]
    positives = label.sum()
    expected = (place[label == 1].sum() - positives * (positives + 1) / 2) / (positives * (n - positives))
    scored = spark.createDataFrame(pd.DataFrame({"probability": score, "bad_review": label})).repartition(7)
    found = [rev.bad_review_roc_auc(scored).first()["auc"] for _ in range(2)]
    assert found == pytest.approx([expected] * 2, rel=1e-9)


def test_constant_feature_and_clashing_level_names(spark):
    rows = spark.createDataFrame([(1.0, "card"), (1.0, "gift card"), (1.0, "gift-card")], "x double, kind string")
    assert [r["x"] for r in rev.standardize(rows, ["x"]).collect()] == [0.0] * 3
    marked, names = rev.one_hot(rows, "kind")
    assert len(set(names)) == 2
    assert sorted(tuple(r[n] for n in names) for r in marked.collect()) == [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0)]


def _buyers(spark, n):
    rng = np.random.default_rng(8)
    frame = pd.DataFrame({"user_id": [f"u{i:05d}" for i in range(n)], "primary_state": np.where(np.arange(n) % 3, "SP", "RJ"), "avg_delay_days": rng.normal(-10, 6, n),
                          "eligible_repurchase_90d": 1, "repurchase_within_90d": (np.arange(n) % 7 == 0).astype(int), "monetary_90d": 1.5, "monetary_long": np.arange(n) + 2.0})
    return frame, spark.createDataFrame(frame).repartition(5)


def test_bootstrap_interval_is_close_to_resampling(spark):
    frame, rows = _buyers(spark, 6000)
    rng = np.random.default_rng(4)
    found = rep.state_delay_bootstrap_ci(rows, k=2).collect()
    assert len(found) == 4
    for r in found:
        x = frame[(frame.primary_state == r["primary_state"]) & (frame.repurchase_within_90d == r["repurchased"])].avg_delay_days.to_numpy()
        low, high = np.quantile(rng.choice(x, (1000, len(x))).mean(axis=1), [0.025, 0.975])
        assert r["n"] == len(x) and r["mean_delay"] == pytest.approx(x.mean())
        assert (r["ci_low"], r["ci_high"]) == pytest.approx((low, high), abs=0.2 * (high - low))


def test_sample_has_the_size_asked_for_and_repeats(spark):
    frame, rows = _buyers(spark, 3000)
    for n in (1, 500, 5000):
        one, two = (rep.ltv_sample(rows, n, seed=7).toPandas().sort_values("user_id") for _ in range(2))
        assert one.user_id.nunique() == len(one) == min(n, 3000) and one.equals(two)
        assert (one.max_value.astype(float) == one.monetary_long.astype(float).max()).all()
    assert abs(frame.monetary_long.mean() - float(rep.ltv_sample(rows, 500).toPandas().monetary_long.astype(float).mean())) < 200


def _forward_rows():
    """Made-up orders: late ones are reviewed badly more often, and the last 90 days have a payment method of their own."""
    rng = np.random.default_rng(12)
    rows = []
    for i in range(3000):
        day = int(rng.integers(0, 400))
        delay, gmv = float(rng.normal(0, 5)), float(rng.gamma(2, 50))
        bad = rng.random() < 1 / (1 + np.exp(1 - 0.4 * delay))
        method = "pix" if day >= 310 and i % 5 == 0 else ("boleto", "credit_card", "voucher")[i % 3]
        rows.append((f"o{i}", dt.datetime(2022, 1, 1) + dt.timedelta(days=day, hours=i % 24), delay, gmv, 1 + i % 4, float(rng.gamma(2, 8)), method, 1 if bad else 5, 1))
    return [*rows, ("end", dt.datetime(2022, 1, 1) + dt.timedelta(days=400), None, 1.0, 1, 1.0, "boleto", None, 0)]


def test_forward_test_learns_from_earlier_orders_alone(spark):
    schema = ("order_id string, purchase_ts timestamp_ntz, delay_days double, gmv double, items_cnt bigint, freight_value double, "
              "payment_method string, review_score int, has_review int")
    rows = _forward_rows()
    found = {r["part"]: r for r in rev.bad_review_forward_test(spark.createDataFrame(rows, schema)).collect()}

    cut = dt.datetime(2022, 1, 1) + dt.timedelta(days=310)
    parts = {"train": [r for r in rows[:-1] if r[1] < cut], "test": [r for r in rows[:-1] if r[1] >= cut]}
    numbers = {k: np.array([r[2:6] for r in part], float) for k, part in parts.items()}
    mean, std = numbers["train"].mean(axis=0), numbers["train"].std(axis=0, ddof=1)
    x = {k: np.column_stack([np.ones(len(v)), (v - mean) / std, *([float(r[6] == m) for r in parts[k]] for m in ("credit_card", "voucher"))]) for k, v in numbers.items()}
    y = {k: np.array([r[7] <= 2 for r in part], float) for k, part in parts.items()}
    beta, _, _ = _newton(x["train"][:, 1:], y["train"])
    for part in parts:
        p = 1 / (1 + np.exp(-x[part] @ beta))
        wins = (p[y[part] == 1][:, None] > p[y[part] == 0]).mean() + (p[y[part] == 1][:, None] == p[y[part] == 0]).mean() / 2
        r = found[part]
        assert (r["orders"], r["bad_reviews"]) == (len(p), y[part].sum())
        assert (r["mean_probability"], r["auc"]) == pytest.approx((p.mean(), wins), abs=1e-6)

    # Other late orders change nothing about the train part; without any, the test part is empty.
    other = [r if r[1] < cut else (*r[:2], r[2] and -9 * r[2], 5.0, *r[4:]) for r in rows]
    again = {r["part"]: r for r in rev.bad_review_forward_test(spark.createDataFrame(other, schema)).collect()}
    assert again["train"] == found["train"] and again["test"] != found["test"]
    none = {r["part"]: tuple(r) for r in rev.bad_review_forward_test(spark.createDataFrame([r for r in rows if r[1] < cut or r[0] == "end"], schema)).collect()}
    assert none["test"] == ("test", 0, 0, None, None) and none["train"] == tuple(found["train"])
    assert rev.bad_review_forward_test(spark.createDataFrame(rows[:1], schema)).count() == 0
