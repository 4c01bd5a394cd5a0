-- Every candidate with its label and its purchase frequency as a score.
SELECT order_id, product_id, user_id, eval_set, up_orders,
       greatest(order_number - 1, 1) AS n_earlier,
       least(up_orders / n_earlier, 1) AS score,
       coalesce(bought, 0) AS label
FROM shop_orders
JOIN $pair_features USING (user_id)
LEFT JOIN (SELECT DISTINCT order_id, product_id, 1 AS bought FROM train_lines) USING (order_id, product_id)
WHERE eval_set <> 'prior'
