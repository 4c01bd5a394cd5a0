SELECT split AS eval_set, feature,
       count(order_id) AS n_rows, n_rows - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM (SELECT *, unnest(if(eval_set IS NULL, [1, 2], [eval_set])) AS split FROM $feature_values)
GROUP BY split, feature
