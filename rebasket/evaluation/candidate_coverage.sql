WITH candidates AS (
    SELECT order_id, product_id, true AS is_candidate FROM $frequency_scores WHERE eval_set = 'train'
), purchases AS (
    SELECT DISTINCT order_id, product_id, true AS is_purchase
    FROM train_lines
    JOIN shop_orders USING (order_id)
    WHERE eval_set = 'train'
)
SELECT department_id, count(is_candidate) AS n_candidates, count(is_purchase) AS n_purchases,
       count(*) FILTER (is_candidate AND is_purchase) AS n_covered,
       n_covered / nullif(n_purchases, 0) AS coverage, n_covered / nullif(n_candidates, 0) AS positive_rate
FROM candidates
FULL JOIN purchases USING (order_id, product_id)
LEFT JOIN products USING (product_id)
GROUP BY department_id
