SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY n_orders DESC, last_order_number DESC, product_id)::INT
           AS place,
       product_id, product_name, n_orders, last_order_number
FROM (
    SELECT user_id, product_id, count(DISTINCT order_id) AS n_orders, max(order_number) AS last_order_number
    FROM $user_lines
    GROUP BY ALL
)
LEFT JOIN products USING (product_id)
QUALIFY place <= 10
