WITH judged AS (
    SELECT *,
           EXISTS (
               FROM $user_lines earlier
               WHERE earlier.user_id = o.user_id AND earlier.product_id = l.product_id
                 AND earlier.order_number < o.order_number
           )::INT AS expected_flag
    FROM (SELECT 'prior_lines' AS table_name, * FROM prior_lines UNION ALL SELECT 'train_lines', * FROM train_lines) l
    JOIN shop_orders o USING (order_id)
)
SELECT table_name, order_id, product_id, user_id, expected_flag, count(*) AS n_lines
FROM judged
WHERE reordered IS DISTINCT FROM expected_flag
GROUP BY ALL
