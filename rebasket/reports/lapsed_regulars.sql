SELECT user_id, product_id,
       count(DISTINCT order_id) AS n_baskets,
       (max(day) - min(day)) / nullif(n_baskets - 1, 0) AS usual_days,
       max(max(day)) OVER (PARTITION BY user_id) - max(day) AS days_without
FROM prior_lines
JOIN $dated_orders USING (order_id)
GROUP BY user_id, product_id
QUALIFY n_baskets >= 3 AND usual_days > 0 AND days_without > 2 * usual_days + 1e-6
