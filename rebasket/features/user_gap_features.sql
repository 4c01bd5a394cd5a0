WITH gaps AS (
    SELECT user_id, CASE WHEN order_id IN (SELECT order_id FROM prior_lines) THEN days_since_prior_order END AS gap
    FROM shop_orders
)
SELECT user_id, count(gap) AS n_gaps, min(gap) AS u_min_days_bn_orders, max(gap) AS u_max_days_bn_orders,
       avg(gap) AS mean_gap, median(gap) AS median_gap
FROM gaps
GROUP BY user_id
