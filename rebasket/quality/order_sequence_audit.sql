WITH marked AS (
    SELECT *,
           min(order_number) FILTER (eval_set <> 'prior') OVER (PARTITION BY user_id) AS first_target,
           order_id IN (SELECT order_id FROM prior_lines) AS has_lines
    FROM shop_orders
)
SELECT user_id,
       count(*) AS n_orders,
       count(*) FILTER (eval_set <> 'prior') AS n_targets,
       count(*) - count(DISTINCT order_number) AS tied_numbers,
       max(order_number) - count(DISTINCT order_number) FILTER (order_number >= 1) AS missing_numbers,
       count(*) FILTER (eval_set = 'prior' AND order_number >= first_target) AS prior_after_target,
       count(*) FILTER (eval_set = 'prior' AND NOT has_lines) AS empty_prior_orders,
       count(*) FILTER (order_number > 1 AND days_since_prior_order IS NULL) AS lost_gaps
FROM marked
GROUP BY user_id
HAVING n_targets <> 1 OR tied_numbers + missing_numbers + prior_after_target + empty_prior_orders + lost_gaps > 0
