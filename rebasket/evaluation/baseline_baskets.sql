SELECT order_id, eval_set,
       coalesce(string_agg(product_id, ' ' ORDER BY product_id), 'None') AS products,
       count(product_id) AS n_products
FROM shop_orders
LEFT JOIN (SELECT order_id, product_id FROM $frequency_scores WHERE 100 * up_orders > 22::BIGINT * n_earlier)
    USING (order_id)
WHERE eval_set <> 'prior'
GROUP BY order_id, eval_set
