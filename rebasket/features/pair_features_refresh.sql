WITH old_pairs AS (
    SELECT DISTINCT user_id, product_id, true AS is_old FROM $user_lines
), new_pairs AS (
    SELECT DISTINCT user_id, product_id, true AS is_new FROM train_lines JOIN shop_orders USING (order_id)
), all_lines AS (
    SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines
)
SELECT rebuilt.* EXCLUDE (user_x_product),
       CASE WHEN is_old AND is_new THEN 'updated' WHEN is_new THEN 'inserted' ELSE 'unchanged' END AS change_kind
FROM (WITH prior_lines AS (FROM all_lines) FROM $pair_features) rebuilt
LEFT JOIN old_pairs USING (user_id, product_id)
LEFT JOIN new_pairs USING (user_id, product_id)
