"""Reference SQL (DuckDB dialect) for the analysis jobs.

The statements read views that hold the models: ``obt``, ``items``,
``first_order``, ``first_categories``, ``metrics`` and ``rfm``.  Statistics DuckDB cannot express (Student t
p-values, logistic fits) have no constant here and are tested numerically.
"""



def _describe(source: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({c}) AS count, avg({v}) AS mean, "
            f"CASE WHEN count({c}) >= 2 THEN stddev_samp({v}) END AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_ORDER_METRICS_SQL = _describe("obt", [
    "approve_hours", "handling_days", "shipping_days", "total_fulfill_days", "delay_days",
    "items_cnt", "sellers_cnt", "items_value", "freight_value", "is_voucher_user", "gmv",
    "freight_ratio", "avg_item_price", "review_score", "has_review", "purchase_dow",
])

DESCRIBE_USER_METRICS_SQL = _describe("rfm", [
    "frequency", "monetary", "avg_delay_days", "severe_late_rate", "eligible_repurchase_90d",
    "repurchase_within_90d", "monetary_90d", "monetary_365d", "monetary_long", "recency_days",
    "r_score", "f_score", "m_score", "ltv90_score", "ltv365_score", "ltvlong_score",
])

REVIEW_COVERAGE_SQL = f"""SELECT count(*) FILTER (WHERE has_review = 1) AS reviewed_orders,
       count(*) AS total_orders,
       CAST(count(*) FILTER (WHERE has_review = 1) AS DOUBLE) / nullif(count(*), 0) AS coverage
FROM obt"""

_PAIRS = """pairs AS (
    SELECT greatest(delay_days, 0.0) AS x, CAST(review_score AS DOUBLE) AS y
    FROM obt WHERE has_review = 1 AND delay_days IS NOT NULL AND review_score IS NOT NULL)"""

DELAY_REVIEW_PEARSON_SQL = f"""WITH {_PAIRS}
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS pearson
FROM pairs"""

DELAY_REVIEW_SPEARMAN_SQL = f"""WITH {_PAIRS},
ranked AS (
    SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
           rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
    FROM pairs)
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_samp(rx) > 0 AND var_samp(ry) > 0 THEN corr(rx, ry) END AS spearman
FROM ranked"""

REVIEW_BY_DELIVERY_STATUS_SQL = f"""SELECT delivery_status, count(*) AS orders, avg(review_score) AS mean_score,
       CAST(median(review_score) AS DOUBLE) AS median_score
FROM obt WHERE has_review = 1 GROUP BY delivery_status"""

BAD_REVIEW_DATASET_SQL = f"""SELECT order_id, delay_days, CAST(gmv AS DOUBLE) AS gmv, items_cnt, CAST(freight_value AS DOUBLE) AS freight_value,
       payment_method, CASE WHEN review_score <= 2 THEN 1 ELSE 0 END AS bad_review
FROM obt
WHERE has_review = 1 AND delay_days IS NOT NULL AND gmv IS NOT NULL AND items_cnt IS NOT NULL
  AND freight_value IS NOT NULL AND payment_method IS NOT NULL"""

REPURCHASE_RATE_SQL = f"""SELECT count(*) AS total_users,
       count(*) FILTER (WHERE eligible_repurchase_90d = 1) AS eligible_users,
       count(*) FILTER (WHERE eligible_repurchase_90d = 1 AND repurchase_within_90d = 1) AS repurchased_users,
       CAST(count(*) FILTER (WHERE eligible_repurchase_90d = 1 AND repurchase_within_90d = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE eligible_repurchase_90d = 1), 0) AS repurchase_rate,
       1 - CAST(count(*) FILTER (WHERE eligible_repurchase_90d = 1 AND repurchase_within_90d = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE eligible_repurchase_90d = 1), 0) AS churn_rate
FROM rfm"""

LTV_COMPARISON_SQL = f"""SELECT count(*) AS users, avg(CAST(monetary_90d AS DOUBLE)) AS mean_ltv_90d,
       avg(CAST(monetary_long AS DOUBLE)) AS mean_ltv_long
FROM rfm"""

TOP_STATES_SQL = f"""WITH per AS (
    SELECT primary_state, count(*) AS eligible_users,
           count(*) FILTER (WHERE repurchase_within_90d = 1) AS repurchased_users
    FROM rfm WHERE eligible_repurchase_90d = 1 AND primary_state IS NOT NULL GROUP BY primary_state),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY eligible_users DESC, primary_state) AS INTEGER) AS rank FROM per)
SELECT primary_state, eligible_users, repurchased_users, rank FROM ranked WHERE rank <= 3"""

_POOL = """pool AS (
    SELECT c.user_id, c.category, CAST(r.repurchase_within_90d AS INTEGER) AS repurchased
    FROM first_categories c JOIN rfm r ON c.user_id IS NOT DISTINCT FROM r.user_id
    WHERE r.eligible_repurchase_90d = 1)"""

FIRST_ORDER_POOL_SQL = f"WITH {_POOL}\nSELECT * FROM pool"

_TOP_CATS = """top_cats AS (
    SELECT category, repurchased_users,
           CAST(row_number() OVER (ORDER BY repurchased_users DESC, category) AS INTEGER) AS rank
    FROM (SELECT category, count(*) AS repurchased_users FROM pool WHERE repurchased = 1 GROUP BY category) t)"""

REPURCHASER_TOP_CATEGORIES_SQL = f"WITH {_POOL}, {_TOP_CATS}\nSELECT * FROM top_cats WHERE rank <= 10"

HOOK_SAMPLE_CHECK_SQL = f"""WITH {_POOL}, {_TOP_CATS}
SELECT coalesce(max(category), 'N/A') AS top_category, coalesce(max(repurchased_users), 0) AS top_users,
       coalesce(max(repurchased_users), 0) >= 30 AS sufficient
FROM top_cats WHERE rank = 1"""

HOOK_CATEGORY_SCREEN_SQL = f"""WITH {_POOL},
per AS (
    SELECT category, count(*) AS acquisition_users,
           count(*) FILTER (WHERE repurchased = 1) AS repurchased_users_90d
    FROM pool GROUP BY category HAVING count(*) > 500),
ranked AS (
    SELECT *, CAST(repurchased_users_90d AS DOUBLE) / acquisition_users AS repurchase_rate_90d,
           CAST(row_number() OVER (ORDER BY CAST(repurchased_users_90d AS DOUBLE) / acquisition_users DESC,
                                   category) AS INTEGER) AS rank
    FROM per),
baseline AS (
    SELECT CAST(count(*) FILTER (WHERE eligible_repurchase_90d = 1 AND repurchase_within_90d = 1) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE eligible_repurchase_90d = 1), 0) AS baseline_rate FROM rfm)
SELECT category, acquisition_users, repurchased_users_90d, repurchase_rate_90d, baseline_rate, rank
FROM ranked CROSS JOIN baseline WHERE rank <= 10"""

ENTRY_CATEGORY_LTV_SQL = f"""SELECT c.category, count(*) AS users,
       avg(CAST(r.monetary_90d AS DOUBLE)) AS mean_ltv_90d,
       avg(CAST(r.monetary_365d AS DOUBLE)) AS mean_ltv_365d,
       avg(CAST(r.monetary_long AS DOUBLE)) AS mean_ltv_long,
       count(*) FILTER (WHERE r.eligible_repurchase_90d = 1) AS eligible_users,
       CAST(count(*) FILTER (WHERE r.eligible_repurchase_90d = 1 AND r.repurchase_within_90d = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE r.eligible_repurchase_90d = 1), 0) AS repurchase_rate
FROM first_categories c JOIN rfm r ON c.user_id IS NOT DISTINCT FROM r.user_id
GROUP BY c.category"""

_SELLER_CTES = """audit AS (
    SELECT l.order_id, l.order_item_id, l.seller_id,
           CAST(l.shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
           CAST(l.price AS DECIMAL(18,2)) AS price, o.carrier_ts,
           CASE WHEN o.carrier_ts > CAST(l.shipping_limit_date AS TIMESTAMP) THEN 1 ELSE 0 END AS is_sla_breach
    FROM order_lines l JOIN obt o ON l.order_id = o.order_id),
stats AS (
    SELECT a.seller_id, count(DISTINCT a.order_id) AS order_volume, CAST(sum(a.price) AS DECIMAL(28,2)) AS price,
           avg(a.is_sla_breach) AS sla_breach_rate, s.seller_state
    FROM audit a LEFT JOIN sellers s ON a.seller_id = s.seller_id
    GROUP BY a.seller_id, s.seller_state),
gaps AS (
    SELECT s.*, st.state_avg_breach_rate, s.sla_breach_rate - st.state_avg_breach_rate AS performance_gap
    FROM stats s LEFT JOIN (SELECT seller_state, avg(sla_breach_rate) AS state_avg_breach_rate
                            FROM stats WHERE seller_state IS NOT NULL GROUP BY seller_state) st
      ON s.seller_state = st.seller_state),
kept AS (SELECT * FROM gaps WHERE order_volume > 30),
segments AS (
    SELECT k.*,
           CASE WHEN coalesce(k.performance_gap > 0.05, false) AND NOT (CAST(k.price AS DOUBLE) > m.median_price)
                  THEN 'Bad'
                WHEN coalesce(k.performance_gap > 0.05, false) THEN 'Potential'
                WHEN CAST(k.price AS DOUBLE) > m.median_price THEN 'Good'
                ELSE 'Standard' END AS segment
    FROM kept k CROSS JOIN (SELECT median(CAST(price AS DOUBLE)) AS median_price FROM kept) m)"""

_S = f"WITH {_SELLER_CTES}"

SLA_BREACH_ITEMS_SQL = f"{_S}\nSELECT * FROM audit"
SELLER_STATS_SQL = f"{_S}\nSELECT * FROM stats"
SELLER_PERFORMANCE_GAP_SQL = f"{_S}\nSELECT * FROM gaps"
SELLER_SEGMENTS_SQL = f"{_S}\nSELECT * FROM segments"

BREACH_CONCENTRATION_SQL = f"""{_S}
SELECT count(*) AS kept_sellers,
       count(*) FILTER (WHERE segment = 'Bad') AS bad_sellers,
       CAST(count(*) FILTER (WHERE segment = 'Bad') AS DOUBLE) / nullif(count(*), 0) AS bad_share,
       coalesce(sum(CASE WHEN segment = 'Bad' THEN order_volume * sla_breach_rate ELSE 0 END)
                / nullif(sum(order_volume * sla_breach_rate), 0), 0.0) AS concentration
FROM segments"""

SEGMENT_SUMMARY_SQL = f"""{_S}
SELECT segment, count(*) AS sellers, CAST(sum(price) AS DECIMAL(38,2)) AS total_price,
       avg(sla_breach_rate) AS mean_breach_rate,
       CAST(row_number() OVER (ORDER BY sum(price) DESC, segment) AS INTEGER) AS rank
FROM segments GROUP BY segment"""

_RISK = """risk AS (
    SELECT coalesce(list(seller_id ORDER BY seller_id), []) AS bad_seller_ids, count(*) AS bad_sellers,
           CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS exposure, avg(sla_breach_rate) AS mean_breach_rate
    FROM segments WHERE segment = 'Bad')"""

RISK_EXPOSURE_SQL = f"{_S}, {_RISK}\nSELECT * FROM risk"

ROI_SENSITIVITY_SQL = f"""{_S}, {_RISK}
SELECT r.recovery, m.margin, CAST(risk.exposure AS DOUBLE) * r.recovery * m.margin AS saved_profit
FROM (VALUES (0.05), (0.10), (0.15), (0.20), (0.25), (0.30)) r(recovery)
CROSS JOIN (VALUES (0.10), (0.15), (0.20)) m(margin)
CROSS JOIN risk"""

MONTHLY_ORDER_KPIS_SQL = f"""SELECT purchase_month, count(*) AS orders, count(DISTINCT user_id) AS users,
       CAST(sum(gmv) AS DECIMAL(38,2)) AS gmv,
       avg(CASE WHEN delivery_status <> 'OnTime' THEN 1.0 ELSE 0.0 END) AS late_share,
       avg(delay_days) AS mean_delay_days,
       avg(CASE WHEN has_review = 1 THEN 1.0 ELSE 0.0 END) AS review_coverage,
       avg(review_score) AS mean_review_score
FROM obt GROUP BY purchase_month"""

STATE_DELIVERY_KPIS_SQL = f"""SELECT customer_state, count(*) AS orders, avg(total_fulfill_days) AS mean_fulfill_days,
       avg(delay_days) AS mean_delay_days,
       avg(CASE WHEN delivery_status = 'Late_Severe' THEN 1.0 ELSE 0.0 END) AS severe_late_share,
       avg(review_score) AS mean_review_score
FROM obt GROUP BY customer_state"""

CATEGORY_PERFORMANCE_SQL = f"""SELECT category, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue, avg(is_late) AS late_share,
       avg(review_score) AS mean_review_score
FROM items GROUP BY category"""

SELLER_REVIEW_PROFILE_SQL = f"""SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue, avg(is_late) AS late_share,
       avg(review_score) AS mean_review_score,
       avg(CASE WHEN review_score IS NULL THEN NULL WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END)
         AS bad_review_share
FROM items GROUP BY seller_id"""

COHORT_REPURCHASE_BY_MONTH_SQL = f"""SELECT strftime(first_order_date, '%Y-%m') AS cohort, count(*) AS users,
       count(*) FILTER (WHERE eligible_repurchase_90d = 1) AS eligible_users,
       count(*) FILTER (WHERE eligible_repurchase_90d = 1 AND repurchase_within_90d = 1) AS repurchased_users,
       CAST(count(*) FILTER (WHERE eligible_repurchase_90d = 1 AND repurchase_within_90d = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE eligible_repurchase_90d = 1), 0) AS repurchase_rate,
       avg(CAST(monetary_90d AS DOUBLE)) AS mean_ltv_90d
FROM rfm GROUP BY 1"""

RFM_SEGMENT_MATRIX_SQL = f"""SELECT r_score, f_score, count(*) AS users, CAST(sum(monetary) AS DECIMAL(38,2)) AS total_monetary,
       avg(CAST(monetary AS DOUBLE)) AS mean_monetary
FROM rfm GROUP BY r_score, f_score"""

PAYMENT_METHOD_MIX_SQL = f"""SELECT payment_method, count(*) AS orders, CAST(sum(gmv) AS DECIMAL(38,2)) AS gmv,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM obt) AS order_share,
       avg(CASE WHEN has_review = 1 THEN (CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) END)
         AS bad_review_share
FROM obt GROUP BY payment_method"""

DAILY_ORDERS_SQL = """
SELECT CAST(CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE) AS purchase_date,
       count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
         AS delivered_orders,
       count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
         AND CAST(order_delivered_customer_date AS TIMESTAMP) > CAST(order_estimated_delivery_date AS TIMESTAMP))
         AS late_orders
FROM shop_orders GROUP BY 1"""

REVIEW_ROLLUP_WITH_COUNTS_SQL = """
SELECT order_id, min(CAST(review_score AS INTEGER)) AS review_score, count(*) AS reviews
FROM order_reviews GROUP BY order_id"""

ROUTE_DELIVERY_KPIS_SQL = f"""SELECT s.seller_state, o.customer_state, count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       avg(o.delay_days) AS mean_delay_days,
       avg(CASE WHEN o.delivery_status = 'Late_Severe' THEN 1.0 ELSE 0.0 END) AS severe_late_share,
       avg(CASE WHEN o.carrier_ts > CAST(l.shipping_limit_date AS TIMESTAMP) THEN 1.0 ELSE 0.0 END)
         AS sla_breach_rate
FROM order_lines l JOIN obt o ON l.order_id = o.order_id
LEFT JOIN sellers s ON l.seller_id = s.seller_id
GROUP BY s.seller_state, o.customer_state"""

REVIEW_LAG_PROFILE_SQL = f"""WITH lags AS (
    SELECT o.delivery_status,
           CAST(date_diff('microsecond', o.delivered_ts, CAST(r.review_creation_date AS TIMESTAMP)) AS DOUBLE)
             / 86400000000.0 AS lag_days
    FROM order_reviews r JOIN obt o ON r.order_id = o.order_id)
SELECT delivery_status, count(*) AS reviews, avg(lag_days) AS mean_lag_days,
       quantile_cont(lag_days, 0.5) AS p50_lag_days, quantile_cont(lag_days, 0.9) AS p90_lag_days,
       count(*) FILTER (WHERE lag_days > 30) AS reviews_after_30_days
FROM lags GROUP BY delivery_status"""

SELLER_BREACH_TREND_SQL = f"""{_S}
SELECT m.purchase_month, coalesce(g.segment, 'Unsegmented') AS segment, count(*) AS lines,
       count(DISTINCT a.seller_id) AS sellers, avg(a.is_sla_breach) AS sla_breach_rate
FROM audit a
JOIN (SELECT DISTINCT order_id, purchase_month FROM obt) m ON a.order_id = m.order_id
LEFT JOIN segments g ON a.seller_id = g.seller_id
GROUP BY 1, 2"""

MATERIALIZE_MODELS_SQL = f"""SELECT 'orders_obt' AS model, count(*) AS rows FROM obt
UNION ALL SELECT 'items_atomic', count(*) FROM items
UNION ALL SELECT 'user_first_order', count(*) FROM first_order
UNION ALL SELECT 'user_first_order_categories', count(*) FROM first_categories
UNION ALL SELECT 'user_metrics', count(*) FROM metrics
UNION ALL SELECT 'user_rfm', count(*) FROM rfm"""

BAD_REVIEW_DESIGN_MATRIX_SQL = f"""WITH ds AS (
    SELECT order_id, delay_days, CAST(gmv AS DOUBLE) AS gmv, items_cnt, CAST(freight_value AS DOUBLE) AS freight_value,
           payment_method, CASE WHEN review_score <= 2 THEN 1 ELSE 0 END AS bad_review
    FROM obt
    WHERE has_review = 1 AND delay_days IS NOT NULL AND gmv IS NOT NULL AND items_cnt IS NOT NULL
      AND freight_value IS NOT NULL AND payment_method IS NOT NULL),
m AS (
    SELECT avg(delay_days) AS md, stddev_samp(delay_days) AS sd, avg(gmv) AS mg, stddev_samp(gmv) AS sg,
           avg(items_cnt) AS mi, stddev_samp(items_cnt) AS si, avg(freight_value) AS mf,
           stddev_samp(freight_value) AS sf,
           list_sort(list(DISTINCT payment_method)) AS levels
    FROM ds)
SELECT ds.order_id, ds.bad_review,
       list_concat([1.0, (ds.delay_days - m.md) / m.sd, (ds.gmv - m.mg) / m.sg,
                    (ds.items_cnt - m.mi) / m.si, (ds.freight_value - m.mf) / m.sf],
                   list_transform(m.levels[2:], lambda l: CASE WHEN ds.payment_method = l THEN 1.0 ELSE 0.0 END))
         AS features,
       list_concat(['const', 'delay_days', 'gmv', 'items_cnt', 'freight_value'],
                   list_transform(m.levels[2:], lambda l: 'payment_method_' || replace(replace(l, ' ', '_'), '-', '_')))
         AS feature_names
FROM ds CROSS JOIN m"""

OVERDUE_ORDER_WATCHLIST_SQL = """
WITH late AS (
  SELECT DISTINCT *, (SELECT max(order_purchase_timestamp::TIMESTAMP) FROM shop_orders) AS as_of FROM shop_orders
  WHERE order_delivered_customer_date IS NULL AND lower(trim(order_status)) NOT IN ('delivered', 'canceled', 'unavailable')
)
SELECT order_id, order_status,
  CASE WHEN order_delivered_carrier_date IS NOT NULL THEN 'in_transit'
       WHEN order_approved_at IS NOT NULL THEN 'awaiting_handoff' ELSE 'awaiting_approval' END AS stage,
  epoch(as_of - order_estimated_delivery_date::TIMESTAMP) / 86400 AS days_overdue,
  coalesce((SELECT list_sort(list(DISTINCT seller_id)) FROM order_lines l WHERE l.order_id = late.order_id), []) AS seller_ids,
  coalesce((SELECT sum(price::DECIMAL(18, 2)) FROM order_lines l WHERE l.order_id = late.order_id), 0) AS items_value
FROM late WHERE order_estimated_delivery_date::TIMESTAMP < as_of
"""

LATE_CAUSE_SPLIT_SQL = f"""
WITH sla AS ({SLA_BREACH_ITEMS_SQL}),
     rows AS (SELECT *, (order_id IN (SELECT order_id FROM sla WHERE is_sla_breach = 1))::INT AS seller_late FROM obt)
SELECT delivery_status, seller_late, count(*) AS orders,
  count(*) / (SELECT count(*) FROM obt o WHERE o.delivery_status = rows.delivery_status) AS status_share,
  avg(handling_days) AS mean_handling_days, avg(shipping_days) AS mean_shipping_days, avg(review_score) AS mean_review_score,
  avg((review_score <= 2)::INT) AS bad_review_share
FROM rows GROUP BY delivery_status, seller_late
"""

SECOND_ORDER_CATEGORIES_SQL = """
WITH buyers AS (SELECT user_id, first_order_date FROM metrics WHERE repurchase_within_90d = 1 AND user_id IS NOT NULL),
     second AS (SELECT user_id, order_id FROM obt JOIN buyers USING (user_id) WHERE purchase_ts::DATE > first_order_date
                QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY purchase_ts, order_id) = 1),
     entered AS (SELECT user_id, category FROM first_categories JOIN buyers USING (user_id)),
     totals AS (SELECT category, count(DISTINCT user_id) AS n FROM entered GROUP BY category)
SELECT e.category AS first_category, coalesce(i.category, 'unknown') AS second_category, count(DISTINCT e.user_id) AS buyers,
  count(DISTINCT e.user_id) / any_value(t.n) AS share
FROM entered e JOIN totals t USING (category) JOIN second USING (user_id) JOIN items i USING (order_id)
GROUP BY e.category, coalesce(i.category, 'unknown')
"""

REPURCHASE_TIME_CURVE_SQL = """
WITH first AS (SELECT user_id, min(purchase_ts::DATE) AS d FROM obt WHERE user_id IS NOT NULL GROUP BY user_id),
     later AS (SELECT user_id, min(purchase_ts::DATE) AS d FROM obt JOIN first USING (user_id) WHERE purchase_ts::DATE > d GROUP BY user_id),
     buyers AS (SELECT later.d IS NOT NULL AS back, coalesce(later.d, (SELECT max(purchase_ts::DATE) FROM obt)) - first.d AS day
                FROM first LEFT JOIN later USING (user_id)),
     days AS (SELECT day, (SELECT count(*) FROM buyers b WHERE b.day >= buyers.day) AS at_risk, count(*) AS repurchased
              FROM buyers WHERE back GROUP BY day)
SELECT day::INT AS day, at_risk, repurchased, 1 - product(1 - repurchased / at_risk) OVER (ORDER BY day) AS repurchase_share FROM days
"""

SELLER_GOVERNANCE_FOLLOWUP_SQL = f"""
WITH segments AS ({SELLER_SEGMENTS_SQL}),
     talks AS (SELECT seller_id, min(governance_date::TIMESTAMP) AS governance_date FROM seller_governance GROUP BY seller_id),
     checked AS (SELECT l.seller_id, s.seller_state, o.purchase_ts, coalesce((o.carrier_ts > l.shipping_limit_date::TIMESTAMP)::INT, 0) AS breach
                 FROM order_lines l JOIN obt o USING (order_id) LEFT JOIN sellers s USING (seller_id)),
     wanted AS (SELECT DISTINCT c.seller_id, segment, c.seller_state, governance_date FROM checked c LEFT JOIN talks USING (seller_id)
                LEFT JOIN segments USING (seller_id) WHERE governance_date IS NOT NULL OR segment = 'Bad'),
     own AS (SELECT w.*, count(*) FILTER (purchase_ts < governance_date) AS n_before, avg(breach) FILTER (purchase_ts < governance_date) AS before,
               count(*) FILTER (purchase_ts >= governance_date) AS n_after, avg(breach) FILTER (purchase_ts >= governance_date) AS after
             FROM wanted w JOIN checked c USING (seller_id) GROUP BY ALL)
SELECT seller_id, segment, seller_state, governance_date, if(governance_date IS NULL, NULL, n_before) AS lines_before, before AS breach_rate_before,
  if(governance_date IS NULL, NULL, n_after) AS lines_after, after AS breach_rate_after, after - before AS breach_change,
  (SELECT avg(breach) FILTER (c.purchase_ts >= own.governance_date) - avg(breach) FILTER (c.purchase_ts < own.governance_date)
   FROM checked c WHERE c.seller_state = own.seller_state) AS state_breach_change
FROM own
"""
