SELECT order_dow, order_hour_of_day,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_users, count(*) AS n_lines,
       n_lines / n_orders AS mean_basket_size,
       count(*) FILTER (reordered = 1) / n_lines AS reorder_rate,
       n_orders / sum(n_orders) OVER () AS order_share
FROM $user_lines
GROUP BY order_dow, order_hour_of_day
