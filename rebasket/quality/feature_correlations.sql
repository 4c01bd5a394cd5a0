WITH variables AS (
    SELECT order_id, product_id, feature, value FROM $feature_values WHERE eval_set IS DISTINCT FROM 2
    UNION ALL
    SELECT order_id, product_id, 'label', label FROM $feature_matrix WHERE eval_set = 1
    UNION ALL
    SELECT NULL, NULL, 'label', NULL
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       count(a.value + b.value) AS n_rows,
       CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
             AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
            THEN corr(a.value, b.value) END AS correlation
FROM variables a
JOIN variables b ON a.order_id IS NOT DISTINCT FROM b.order_id AND a.product_id IS NOT DISTINCT FROM b.product_id
WHERE a.feature < b.feature
GROUP BY a.feature, b.feature
