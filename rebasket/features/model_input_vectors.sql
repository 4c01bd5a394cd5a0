SELECT order_id, product_id, eval_set, label,
       list_transform(
           list_value(*COLUMNS(* EXCLUDE (order_id, product_id, eval_set, label))), lambda value: coalesce(value, -1)
       ) AS features
FROM $numeric_features
