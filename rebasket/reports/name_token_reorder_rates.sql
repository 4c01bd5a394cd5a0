SELECT token, count(DISTINCT product_id) AS n_products, count(order_id) AS n_lines,
       count(*) FILTER (reordered = 1) / nullif(n_lines, 0) AS reorder_rate, count(DISTINCT user_id) AS n_users
FROM (SELECT product_id, unnest(tokens) AS token FROM $product_tokens)
LEFT JOIN prior_lines USING (product_id)
LEFT JOIN shop_orders USING (order_id)
GROUP BY token
