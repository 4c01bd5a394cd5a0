-- One row per candidate and descriptive feature, and for every feature one more row that belongs to no candidate.
SELECT order_id, product_id, eval_set, feature, value
FROM (FROM $numeric_features UNION ALL BY NAME SELECT NULL::BIGINT AS order_id)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (order_id, product_id, eval_set, label))))
