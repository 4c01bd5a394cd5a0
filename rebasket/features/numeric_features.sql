-- The matrix with its 27 descriptive features as doubles.
SELECT order_id, product_id, eval_set, label,
       COLUMNS(* EXCLUDE (order_id, user_id, product_id, user_x_product, up_last_order_id, eval_set, label))::DOUBLE
FROM $feature_matrix
