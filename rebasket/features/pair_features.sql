SELECT user_id, product_id,
       try_cast(user_id::HUGEINT * 100000 + product_id AS BIGINT) AS user_x_product,
       count(*) AS up_orders,
       count(*) FILTER (reordered = 1) AS up_reorders,
       up_reorders / up_orders AS up_reorder_rate,
       coalesce(sum(add_to_cart_order), 0)::BIGINT AS up_sum_pos_in_cart,
       last(order_id ORDER BY order_number, order_id) AS up_last_order_id,
       first(days_since_prior_order ORDER BY order_number, order_id) AS up_days_since_prior_order
FROM $user_lines
GROUP BY user_id, product_id
