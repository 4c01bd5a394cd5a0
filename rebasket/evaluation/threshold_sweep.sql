WITH per_order AS (
    SELECT threshold_pct,
           count(*) FILTER (label = 1) AS n_true,
           count(*) FILTER (score > threshold_pct / 100) AS kept,
           count(*) FILTER (score > threshold_pct / 100 AND label = 1) AS hits
    FROM (SELECT order_id, unnest(range(101)) AS threshold_pct FROM shop_orders WHERE eval_set = 'train')
    LEFT JOIN $frequency_scores USING (order_id)
    GROUP BY threshold_pct, order_id
)
SELECT threshold_pct::INT AS threshold_pct,
       coalesce(sum(kept), 0)::BIGINT AS n_kept,
       coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg(CASE WHEN n_true + kept = 0 THEN 1 ELSE 2 * hits / (n_true + kept) END) AS mean_f1
FROM range(101) thresholds(threshold_pct)
LEFT JOIN per_order USING (threshold_pct)
GROUP BY ALL
