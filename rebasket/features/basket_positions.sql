-- Each order with prior lines, its place among its user's baskets, and its distinct products.
SELECT order_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS place,
       count(*) OVER (PARTITION BY user_id) AS last_place,
       list(DISTINCT product_id) AS product_ids
FROM $user_lines
GROUP BY order_id, user_id, order_number
