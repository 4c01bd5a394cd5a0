WITH last_orders AS (
    SELECT user_id, max((order_number, order_id)) AS last_place
    FROM $user_lines
    WHERE eval_set = 'prior'
    GROUP BY user_id
), kept_orders AS (
    SELECT * EXCLUDE (last_place) REPLACE (if((order_number, order_id) = last_place, 'train', 'prior') AS eval_set)
    FROM shop_orders
    JOIN last_orders USING (user_id)
    WHERE (order_number, order_id) <= last_place
), kept_lines AS (
    SELECT prior_lines.*, eval_set FROM prior_lines JOIN kept_orders USING (order_id)
)
FROM (
    WITH shop_orders AS (FROM kept_orders),
         prior_lines AS (SELECT * EXCLUDE (eval_set) FROM kept_lines WHERE eval_set = 'prior'),
         train_lines AS (SELECT * EXCLUDE (eval_set) FROM kept_lines WHERE eval_set = 'train')
    FROM $feature_matrix
)
