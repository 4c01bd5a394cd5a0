WITH purchases AS (
    SELECT user_id, product_id,
           day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id) AS days
    FROM (SELECT DISTINCT order_id, product_id FROM prior_lines)
    JOIN $dated_orders USING (order_id)
)
SELECT product_id,
       count(DISTINCT user_id) AS n_buyers,
       count(DISTINCT user_id) FILTER (days IS NOT NULL) AS n_repeat_buyers,
       count(days) AS n_intervals, avg(days) AS mean_days, median(days) AS median_days
FROM purchases
GROUP BY product_id
