"""Delivery delay versus review score, and the bad-review risk model.

Correlations, medians, AUC and ROC points are exact and distributed: ranks and
running counts come from ``operators.ranking`` (range-partitioned sorts over
distinct values) instead of one-partition windows.  The logistic model is
Spark ML's iteratively reweighted least squares (``GeneralizedLinearRegression``),
so only coefficients and their covariance reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import normal_two_sided_p
from ..operators.quantiles import describe_numeric
from ..operators.ranking import materialized, mid_ranks, running_total
from .catalog import kept_models, lazy_models

ORDER_NUMERIC_COLUMNS = (
    "approve_hours", "handling_days", "shipping_days", "total_fulfill_days", "delay_days",
    "items_cnt", "sellers_cnt", "items_value", "freight_value", "is_voucher_user", "gmv",
    "freight_ratio", "avg_item_price", "review_score", "has_review", "purchase_dow",
)

USER_NUMERIC_COLUMNS = (
    "frequency", "monetary", "avg_delay_days", "severe_late_rate", "eligible_repurchase_90d",
    "repurchase_within_90d", "monetary_90d", "monetary_365d", "monetary_long", "recency_days",
    "r_score", "f_score", "m_score", "ltv90_score", "ltv365_score", "ltvlong_score",
)

BAD_REVIEW_MAX_SCORE = 2
NUMERIC_FEATURES = ("delay_days", "gmv", "items_cnt", "freight_value")
# Two-sided 95% normal quantile used for Wald intervals.
Z_95 = 1.959964


def review_coverage(obt: DataFrame) -> DataFrame:
    """Reviewed orders, all orders and their ratio."""
    return obt.agg(
        F.count_if(F.col("has_review") == 1).cast("bigint").alias("reviewed_orders"),
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
    ).withColumn("coverage", F.try_divide(F.col("reviewed_orders").cast("double"), F.col("total_orders")))


def review_by_delivery_status(obt: DataFrame) -> DataFrame:
    """Count, mean and exact median review score per delivery status.

    Spark's exact ``median`` keeps one counter per *distinct* value in its
    partial-aggregation buffer; a review score has five values, so the buffer
    stays tiny however many orders a status holds.
    """
    reviewed = obt.filter(F.col("has_review") == 1)
    return reviewed.groupBy("delivery_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("review_score").alias("mean_score"),
        F.median("review_score").cast("double").alias("median_score"),
    )


def delay_score_pairs(obt: DataFrame) -> DataFrame:
    """x = delay floored at 0, y = review score, for reviewed rows having both."""
    return obt.filter(
        (F.col("has_review") == 1) & F.col("delay_days").isNotNull() & F.col("review_score").isNotNull()
    ).select(F.greatest(F.col("delay_days"), F.lit(0.0)).alias("x"), F.col("review_score").cast("double").alias("y"))


def delay_review_pearson(obt: DataFrame) -> DataFrame:
    """Sample Pearson correlation; NULL below 2 pairs or for a constant side."""
    pairs = delay_score_pairs(obt)
    return pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("pearson"),
    ).select("n_pairs", F.when(F.col("n_pairs") >= 2, F.col("pearson")).alias("pearson"))


def spearman(pairs: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Spearman correlation with tied values sharing their mean rank.

    Pairs are first counted per distinct (x, y); ranks of the distinct values
    of each side come from distributed running counts and are joined to the
    distinct pairs, so a value shared by most rows (delay 0) costs one row per
    distinct partner, not one per pair.  The correlation is then a weighted
    Pearson on ranks centred at their known mean (N + 1) / 2.
    """
    cells = materialized(pairs.groupBy(x, y).agg(F.count(F.lit(1)).alias("_w")))
    rx = mid_ranks(cells.groupBy(x).agg(F.sum("_w").alias("_c")), x, "_c", "_rx").drop("_c")
    ry = mid_ranks(cells.groupBy(y).agg(F.sum("_w").alias("_c")), y, "_c", "_ry").drop("_c")
    ranked = cells.join(rx, x).join(ry, y)
    totals = ranked.agg(F.sum("_w").alias("_n"))
    with_n = ranked.crossJoin(F.broadcast(totals))
    mean = (F.col("_n") + F.lit(1)) / F.lit(2.0)
    dx = F.col("_rx") - mean
    dy = F.col("_ry") - mean
    agg = with_n.agg(
        F.first("_n").alias("n_pairs"),
        F.sum(F.col("_w") * dx * dy).alias("sxy"),
        F.sum(F.col("_w") * dx * dx).alias("sxx"),
        F.sum(F.col("_w") * dy * dy).alias("syy"),
    )
    return agg.select(
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        F.when(
            (F.col("n_pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
            F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
        ).alias("spearman"),
    )


def delay_review_spearman(obt: DataFrame) -> DataFrame:
    return spearman(delay_score_pairs(obt))


def describe_order_metrics(obt: DataFrame) -> DataFrame:
    return describe_numeric(obt, ORDER_NUMERIC_COLUMNS)


def describe_user_metrics(rfm: DataFrame) -> DataFrame:
    return describe_numeric(rfm, USER_NUMERIC_COLUMNS)


# --- bad-review model -------------------------------------------------------

def bad_review_dataset(obt: DataFrame, max_bad: int = BAD_REVIEW_MAX_SCORE, extra: Sequence[str] = ()) -> DataFrame:
    """Reviewed orders with complete features; label 1 when score <= max_bad. Columns named in `extra` follow."""
    return obt.filter(
        (F.col("has_review") == 1)
        & F.col("delay_days").isNotNull() & F.col("gmv").isNotNull() & F.col("items_cnt").isNotNull()
        & F.col("freight_value").isNotNull() & F.col("payment_method").isNotNull()
    ).select(
        "order_id",
        F.col("delay_days").cast("double").alias("delay_days"),
        F.col("gmv").cast("double").alias("gmv"),
        F.col("items_cnt").cast("bigint").alias("items_cnt"),
        F.col("freight_value").cast("double").alias("freight_value"),
        "payment_method",
        F.when(F.col("review_score") <= max_bad, 1).otherwise(0).alias("bad_review"),
        *extra,
    )


def column_moments(df: DataFrame, cols) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each column."""
    found = df.agg(*[e for c in cols for e in (F.avg(c).cast("double"), F.stddev_samp(c))]).first()
    return {c: (found[2 * i], found[2 * i + 1]) for i, c in enumerate(cols)}


def standardize(df: DataFrame, cols, moments: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Replace each column by its z-score, (value - mean) / sample std, with the
    `moments` of other rows or by default of these.  A column without spread becomes 0."""
    moments = moments or column_moments(df, list(cols))
    return df.withColumns({
        c: F.when(F.col(c).isNotNull(), F.coalesce(F.try_divide(F.col(c) - F.lit(mean), F.lit(std).cast("double")), F.lit(0.0)))
        for c, (mean, std) in moments.items()})


def category_levels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-NULL values of a low-cardinality column, in code-point order
    (collected: a handful of payment-type combinations)."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def one_hot(df: DataFrame, col: str, levels: list[str] | None = None, prefix: str | None = None):
    """0/1 indicator columns for every level except the smallest (the
    baseline); spaces and hyphens in level names become underscores. A name that
    an earlier level has already gets the level's number as well. Returns the frame and the new column names."""
    levels = category_levels(df, col) if levels is None else levels
    prefix = prefix or f"{col}_"
    names: list[str] = []
    for i, level in enumerate(levels[1:], 2):
        name = prefix + level.replace(" ", "_").replace("-", "_")
        names.append(f"{name}_{i}" if name in names else name)
    cols = {n: F.when(F.col(col) == F.lit(level), 1.0).otherwise(0.0) for n, level in zip(names, levels[1:])}
    return df.withColumns(cols), names


@dataclass(frozen=True)
class Scale:
    """What the design matrix takes over from the rows a model is fitted on: moments of the numbers, and payment levels."""

    moments: dict[str, tuple[float | None, float | None]]
    levels: list[str]

    @classmethod
    def of(cls, dataset: DataFrame) -> Scale:
        return cls(column_moments(dataset, NUMERIC_FEATURES), category_levels(dataset, "payment_method"))


def bad_review_design_matrix(dataset: DataFrame, scale: Scale | None = None) -> DataFrame:
    """Intercept, z-scored numeric features (sample std), and one 0/1 column per
    payment level except the smallest, as one feature array per row.

    `scale` is that of the rows a model was fitted on, by default of these rows. A
    payment method that it does not have sets no indicator."""
    scale = scale or Scale.of(dataset)
    encoded, indicators = one_hot(standardize(dataset, NUMERIC_FEATURES, scale.moments), "payment_method", scale.levels)
    names = ["const", *NUMERIC_FEATURES, *indicators]
    return encoded.select(
        "order_id",
        "bad_review",
        F.array(F.lit(1.0), *[F.col(c).cast("double") for c in (*NUMERIC_FEATURES, *indicators)]).alias("features"),
        F.array(*[F.lit(n) for n in names]).alias("feature_names"),
    )


class ModelNotConverged(RuntimeError):
    """Raised when the logistic fit has no finite maximum (separated classes)."""


@dataclass
class LogitFit:
    terms: list[str]
    coef: list[float]
    std_err: list[float]
    log_likelihood: float
    null_log_likelihood: float
    iterations: int

    @property
    def pseudo_r2(self) -> float:
        return 1.0 - self.log_likelihood / self.null_log_likelihood if self.null_log_likelihood else float("nan")


def single_class_levels(design: DataFrame) -> list[str]:
    """Indicator levels (and the baseline) whose rows all carry one label.

    Any such level makes the likelihood increase without bound along that
    level's coefficient, so no finite maximum exists; checking it with one
    small aggregate avoids running the solver to its iteration limit.
    """
    names = design.select("feature_names").first()
    if names is None:
        return []
    terms = list(names[0])
    levels = [i for i, t in enumerate(terms) if t.startswith("payment_method_")]
    is_base = F.lit(True)
    aggs = []
    for i in levels:
        x = F.element_at("features", i + 1)
        is_base = is_base & (x == 0)
        aggs += [F.sum(x).alias(f"n{i}"), F.sum(x * F.col("bad_review")).alias(f"b{i}")]
    aggs += [F.sum(F.when(is_base, 1.0).otherwise(0.0)).alias("n_base"),
             F.sum(F.when(is_base, F.col("bad_review")).otherwise(0.0)).alias("b_base")]
    row = design.agg(*aggs).first()
    bad = []
    for i in levels:
        n, b = row[f"n{i}"] or 0.0, row[f"b{i}"] or 0.0
        if b == 0 or b == n:
            bad.append(terms[i])
    if (row["n_base"] or 0.0) > 0 and (row["b_base"] in (0, row["n_base"])):
        bad.append("baseline level")
    return bad


def fit_logit(design: DataFrame, max_iter: int = 25, tol: float = 1e-8) -> LogitFit:
    """Unpenalised maximum-likelihood logistic fit of bad_review on features.

    The design already holds the intercept column, so Spark's own intercept is
    off.  Standard errors come from the inverse Fisher information, which for
    the canonical logit link equals the observed information.  Separation is
    reported as ``ModelNotConverged`` instead of returning a diverged fit.
    """
    names = design.select("feature_names").first()
    if names is None:
        raise ModelNotConverged("no modelling rows")
    terms = list(names[0])
    separated_levels = single_class_levels(design)
    if separated_levels:
        raise ModelNotConverged(
            "no finite maximum-likelihood estimate: every row of "
            + ", ".join(separated_levels) + " has the same label")
    # Spark fits the intercept itself (the const column is left out of the
    # vector); its coefficient and standard error are reported last.
    data = design.select(array_to_vector(F.slice("features", 2, len(terms) - 1)).alias("features"),
                         F.col("bad_review").cast("double").alias("label")).persist()
    try:
        return _fitted(data, terms, max_iter, tol)
    finally:
        data.unpersist()


def _fitted(data: DataFrame, terms: list[str], max_iter: int, tol: float) -> LogitFit:
    """The fit over rows that every iteration reads again, so `data` should be kept by Spark."""
    glr = GeneralizedLinearRegression(family="binomial", link="logit", fitIntercept=True,
                                      regParam=0.0, maxIter=max_iter, tol=tol)
    model = glr.fit(data)
    summary = model.summary
    coef = [float(model.intercept)] + [float(v) for v in model.coefficients.toArray()]
    try:
        errors = [float(v) for v in summary.coefficientStandardErrors]
    except Exception as exc:  # singular information matrix
        raise ModelNotConverged(f"information matrix is singular: {exc}") from exc
    std_err = [errors[-1]] + errors[:-1]
    iterations = summary.numIterations
    deviance = float(summary.deviance)
    counts = data.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = float(counts["n"]), float(counts["pos"] or 0.0)
    null_ll = 0.0
    for k in (pos, n - pos):
        if k > 0:
            null_ll += k * math.log(k / n)
    separated = (
        iterations >= max_iter
        or not all(math.isfinite(v) for v in coef + std_err)
        or any(abs(b) > 25 and se > 1e3 for b, se in zip(coef, std_err))
        or deviance < 1e-6 * max(n, 1.0)
    )
    if separated:
        raise ModelNotConverged(
            f"logistic fit did not converge to a finite maximum after {iterations} iterations "
            "(the classes are probably separated)")
    return LogitFit(terms, coef, std_err, -deviance / 2.0, null_ll, iterations)


def fit_table(spark: SparkSession, fit: LogitFit | None) -> DataFrame:
    """One row per term: coef, std_err, z, p, log-likelihood, pseudo R^2."""
    schema = ("term string, coef double, std_err double, log_likelihood double, pseudo_r2 double, _i int")
    rows = [] if fit is None else [
        (t, b, se, fit.log_likelihood, fit.pseudo_r2, i)
        for i, (t, b, se) in enumerate(zip(fit.terms, fit.coef, fit.std_err))
    ]
    df = spark.createDataFrame(rows, schema)
    z = F.try_divide(F.col("coef"), F.col("std_err"))
    return df.orderBy("_i").select(
        "term", "coef", "std_err", z.alias("z"), normal_two_sided_p(z).alias("p_value"),
        "log_likelihood", "pseudo_r2",
    )


def fit_bad_review_logit(design: DataFrame) -> DataFrame:
    """Fit table, or an empty table with a warning when the fit has no finite maximum."""
    spark = design.sparkSession
    try:
        fit = fit_logit(design)
    except ModelNotConverged as exc:
        import warnings
        warnings.warn(str(exc))
        fit = None
    return fit_table(spark, fit)


def bad_review_odds_ratios(fit: DataFrame) -> DataFrame:
    """exp(coef) with 95% Wald bounds, ranked from the largest odds ratio."""
    from pyspark.sql import Window
    ranked = fit.select(
        "term",
        F.exp("coef").alias("odds_ratio"),
        F.exp(F.col("coef") - F.lit(Z_95) * F.col("std_err")).alias("ci_low"),
        F.exp(F.col("coef") + F.lit(Z_95) * F.col("std_err")).alias("ci_high"),
    )
    # One row per model term: a handful of rows, so a global window is fine.
    order = Window.orderBy(F.col("odds_ratio").desc(), F.col("term").asc())
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def score_bad_review(design: DataFrame, fit: DataFrame, threshold: float = 0.5) -> DataFrame:
    """In-sample probability and 0/1 prediction (strictly above the threshold)."""
    # One coefficient per model term, matched to the design's feature order by name.
    by_term = {r["term"]: r["coef"] for r in fit.select("term", "coef").collect()}
    first = design.select("feature_names").first()
    names = list(first[0]) if first is not None else []
    coefs = [by_term[n] for n in names] if by_term and names else []
    if not coefs:
        return design.sparkSession.createDataFrame(
            [], "order_id string, bad_review int, probability double, predicted int")
    beta = F.array(*[F.lit(float(b)) for b in coefs])
    eta = F.aggregate(
        F.arrays_zip(F.col("features").alias("x"), beta.alias("b")),
        F.lit(0.0),
        lambda acc, p: acc + p["x"] * p["b"],
    )
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return design.select("order_id", "bad_review", prob.alias("probability")).withColumn(
        "predicted", F.when(F.col("probability") > F.lit(threshold), 1).otherwise(0))


def bad_review_forward_test(obt: DataFrame, test_days: int = 90) -> DataFrame:
    """How well a model fitted on earlier orders ranks the bad reviews of the last `test_days` days.

    One row per part, train and test: orders, bad_reviews, mean_probability and auc. Scale, levels and coefficients
    come from the train part alone. No rows if it yields no model.
    """
    end = obt.agg(F.max(F.to_date("purchase_ts"))).first()[0]
    late = F.coalesce(F.to_date("purchase_ts") >= F.date_sub(F.lit(end).cast("date"), test_days), F.lit(False))
    dataset = materialized(bad_review_dataset(obt, extra=["purchase_ts"]).withColumn("late", late).drop("purchase_ts"))
    train = dataset.where("not late")
    scale = Scale.of(train)
    fit = materialized(fit_bad_review_logit(bad_review_design_matrix(train, scale)))
    results = []
    for part, rows in (("train", train), ("test", dataset.where("late"))):
        scored = materialized(score_bad_review(bad_review_design_matrix(rows, scale), fit))
        sums = scored.agg(F.count("*").alias("orders"), F.count_if(F.col("bad_review") == 1).alias("bad_reviews"), F.avg("probability").alias("mean_probability"))
        results.append(sums.crossJoin(bad_review_roc_auc(scored).select("auc")).select(F.lit(part).alias("part"), "*"))
    return results[0].unionByName(results[1]).where(F.lit(not fit.isEmpty()))


def _score_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("probability").agg(
        F.count_if(F.col("bad_review") == 1).cast("double").alias("pos"),
        F.count_if(F.col("bad_review") == 0).cast("double").alias("neg"),
    )


def bad_review_roc_auc(scored: DataFrame) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ranked correctly, ties half."""
    cum = running_total(_score_counts(scored), [F.col("probability").asc()], ["neg"])
    below = F.col("neg_cum") - F.col("neg")
    out = cum.agg(
        F.coalesce(F.sum("pos"), F.lit(0.0)).alias("P"),
        F.coalesce(F.sum("neg"), F.lit(0.0)).alias("N"),
        F.sum(F.col("pos") * (below + F.col("neg") / F.lit(2.0))).alias("_wins"),
    )
    return out.select(
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_wins") / (F.col("P") * F.col("N"))).alias("auc"),
    )


def bad_review_roc_curve(scored: DataFrame) -> DataFrame:
    """One ROC point per distinct probability t: rates of rows with prob >= t."""
    counts = _score_counts(scored)
    cum = running_total(counts, [F.col("probability").desc()], ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    return cum.crossJoin(F.broadcast(totals)).select(
        F.col("probability").alias("threshold"),
        F.try_divide(F.col("neg_cum"), F.col("_N")).alias("fpr"),
        F.try_divide(F.col("pos_cum"), F.col("_P")).alias("tpr"),
    )


def bad_review_classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    c = scored.agg(
        F.count_if((F.col("bad_review") == 1) & (F.col("predicted") == 1)).alias("tp"),
        F.count_if((F.col("bad_review") == 0) & (F.col("predicted") == 1)).alias("fp"),
        F.count_if((F.col("bad_review") == 1) & (F.col("predicted") == 0)).alias("fn"),
        F.count_if((F.col("bad_review") == 0) & (F.col("predicted") == 0)).alias("tn"),
    ).select(*[F.col(k).cast("double").alias(k) for k in ("tp", "fp", "fn", "tn")])

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    p1, r1 = ratio(F.col("tp"), F.col("tp") + F.col("fp")), ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = ratio(F.col("tn"), F.col("tn") + F.col("fn")), ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    c = c.select("*", p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"))
    c = c.select(
        "*",
        ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")).alias("f1_1"),
        ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")).alias("f1_0"),
        (F.col("tp") + F.col("fn")).alias("s1"),
        (F.col("tn") + F.col("fp")).alias("s0"),
    ).withColumn("n", F.col("s1") + F.col("s0"))

    def wmean(a0, a1):
        return ratio(F.col(a0) * F.col("s0") + F.col(a1) * F.col("s1"), F.col("n"))

    def row(label, p, r, f1, s):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), ratio(F.col("tp") + F.col("tn"), F.col("n")), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2, F.col("n")),
        row("weighted avg", wmean("p0", "p1"), wmean("r0", "r1"), wmean("f1_0", "f1_1"), F.col("n")),
    )
    return c.select(F.explode(rows).alias("_r")).select("_r.*")


# --- jobs -----------------------------------------------------------------

def run_review_coverage(spark, data_dir: str) -> DataFrame:
    """Share of delivered orders with a review."""
    return review_coverage(lazy_models(spark, data_dir).obt)


def run_review_by_delivery_status(spark, data_dir: str) -> DataFrame:
    """Review count, mean and median per delivery status."""
    return review_by_delivery_status(lazy_models(spark, data_dir).obt)


def run_delay_review_pearson(spark, data_dir: str) -> DataFrame:
    """Pearson correlation of floored delay and score."""
    return delay_review_pearson(lazy_models(spark, data_dir).obt)


def run_delay_review_spearman(spark, data_dir: str) -> DataFrame:
    """Spearman correlation of floored delay and score."""
    return delay_review_spearman(lazy_models(spark, data_dir).obt)


def run_describe_order_metrics(spark, data_dir: str) -> DataFrame:
    """Numeric summary of the order wide table."""
    return describe_order_metrics(kept_models(spark, data_dir).obt)


def run_describe_user_metrics(spark, data_dir: str) -> DataFrame:
    """Numeric summary of the RFM table."""
    return describe_user_metrics(kept_models(spark, data_dir, "user_metrics", "user_rfm").rfm)


def run_bad_review_dataset(spark, data_dir: str) -> DataFrame:
    """Modelling rows for bad-review risk."""
    return bad_review_dataset(lazy_models(spark, data_dir).obt)


def _design(spark, data_dir: str) -> DataFrame:
    # The modelling rows give the scale, then feed an iterative fit and scoring.
    return bad_review_design_matrix(materialized(bad_review_dataset(lazy_models(spark, data_dir).obt)))


def run_bad_review_design_matrix(spark, data_dir: str) -> DataFrame:
    """Standardised features with payment indicators and an intercept."""
    return _design(spark, data_dir)


def run_fit_bad_review_logit(spark, data_dir: str) -> DataFrame:
    """Logistic regression of the bad-review label."""
    return fit_bad_review_logit(_design(spark, data_dir))


def run_bad_review_odds_ratios(spark, data_dir: str) -> DataFrame:
    """Odds ratios with 95% Wald intervals."""
    return bad_review_odds_ratios(fit_bad_review_logit(_design(spark, data_dir)))


def _scored(spark, data_dir: str) -> DataFrame:
    design = _design(spark, data_dir)
    fit = fit_bad_review_logit(design)
    return score_bad_review(design, fit)


def run_score_bad_review(spark, data_dir: str) -> DataFrame:
    """In-sample probabilities and predictions."""
    return _scored(spark, data_dir)


def run_bad_review_forward_test(spark, data_dir: str) -> DataFrame:
    """The bad-review model on later orders than it was fitted on."""
    return bad_review_forward_test(lazy_models(spark, data_dir).obt)


def run_bad_review_roc_auc(spark, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the in-sample probabilities."""
    return bad_review_roc_auc(_scored(spark, data_dir))


def run_bad_review_classification_report(spark, data_dir: str) -> DataFrame:
    """Classification report of the in-sample predictions."""
    return bad_review_classification_report(_scored(spark, data_dir))


def run_bad_review_roc_curve(spark, data_dir: str) -> DataFrame:
    """ROC points, one per distinct probability."""
    return bad_review_roc_curve(_scored(spark, data_dir))
