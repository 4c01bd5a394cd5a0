SELECT user_id, aisle_id,
       count(*) AS n_lines,
       count(DISTINCT order_id) AS n_orders,
       count(DISTINCT product_id) AS n_products,
       count(*) FILTER (reordered = 1) / count(*) AS reorder_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS line_share,
       max(order_number) AS last_order_number
FROM $user_lines
LEFT JOIN products USING (product_id)
GROUP BY user_id, aisle_id
