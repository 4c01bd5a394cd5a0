WITH truth AS (
    SELECT order_id, list(product_id) AS true_ids FROM $frequency_scores WHERE label = 1 GROUP BY order_id
), guesses AS (
    SELECT submission, order_id, list_distinct(flatten(list(product_ids))) AS guessed_ids
    FROM $parse_submitted_baskets
    WHERE is_valid
    GROUP BY submission, order_id
)
SELECT submission, order_id,
       guessed_ids IS NOT NULL AS answered,
       coalesce(len(true_ids), 0) AS n_true,
       coalesce(len(guessed_ids), 0) AS n_pred,
       coalesce(len(list_intersect(true_ids, guessed_ids)), 0) AS n_common,
       CASE WHEN NOT answered THEN 0 WHEN n_true + n_pred = 0 THEN 1 ELSE 2 * n_common / (n_true + n_pred) END AS f1
FROM (
    SELECT order_id, unnest((SELECT list(DISTINCT submission) FROM submitted_baskets)) AS submission
    FROM shop_orders
    WHERE eval_set = 'train'
)
LEFT JOIN truth USING (order_id)
LEFT JOIN guesses USING (submission, order_id)
