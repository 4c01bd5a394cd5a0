SELECT order_id, user_id, order_number,
       count(product_id) AS n_lines,
       list_sort(list_distinct(list(product_id))) AS product_ids,
       CASE WHEN user_id IS NULL THEN 'no_order' WHEN n_lines = 0 THEN 'no_lines' ELSE 'matched' END AS match_state
FROM shop_orders
FULL JOIN prior_lines USING (order_id)
WHERE product_id IS NOT NULL OR eval_set = 'prior'
GROUP BY order_id, user_id, order_number
