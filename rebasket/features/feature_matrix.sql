SELECT o.order_id, o.user_id, up.product_id, user_x_product,
       u.* EXCLUDE (user_id, u_all_products),
       p.* EXCLUDE (product_id),
       up.* EXCLUDE (user_id, product_id, user_x_product),
       order_number, order_dow, order_hour_of_day, days_since_prior_order,
       CASE o.eval_set WHEN 'train' THEN 1 ELSE 2 END AS eval_set,
       CASE o.eval_set WHEN 'train' THEN (t.order_id IS NOT NULL)::INT END AS label
FROM shop_orders o
JOIN $pair_features up ON up.user_id = o.user_id
JOIN $user_features u ON u.user_id = o.user_id
JOIN $product_features p ON p.product_id = up.product_id
LEFT JOIN (SELECT DISTINCT order_id, product_id FROM train_lines) t
       ON t.order_id = o.order_id AND t.product_id = up.product_id
WHERE o.eval_set <> 'prior'
