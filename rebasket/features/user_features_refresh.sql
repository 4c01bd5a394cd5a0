WITH current_orders AS $orders_upsert, current_lines AS (
    SELECT * FROM prior_lines
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order, reordered FROM $ingest_lines_csv WHERE folder = 'prior'
)
SELECT *, user_id NOT IN (SELECT user_id FROM shop_orders) AS is_new
FROM (WITH shop_orders AS (FROM current_orders), prior_lines AS (FROM current_lines) FROM $user_features)
