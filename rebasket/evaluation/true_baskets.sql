SELECT order_id,
       coalesce(string_agg(product_id, ' ' ORDER BY product_id), 'None') AS products,
       count(product_id) AS n_products
FROM shop_orders
LEFT JOIN (SELECT order_id, product_id FROM $frequency_scores WHERE label = 1) USING (order_id)
WHERE eval_set = 'train'
GROUP BY order_id
