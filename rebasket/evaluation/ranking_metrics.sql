WITH ranked AS (
    SELECT order_id, label,
           row_number() OVER (PARTITION BY order_id ORDER BY score DESC, product_id) AS place,
           row_number() OVER (PARTITION BY order_id ORDER BY label DESC) AS best_place
    FROM $frequency_scores
    WHERE eval_set = 'train'
), per_order AS (
    SELECT k, order_id, count(*) FILTER (place <= k) AS hits, count(*) AS n_true,
           coalesce(sum(1 / log2(place + 1)) FILTER (place <= k), 0)
               / sum(1 / log2(best_place + 1)) FILTER (best_place <= k) AS ndcg
    FROM (SELECT *, unnest([1, 5, 10, 20]) AS k FROM ranked WHERE label = 1)
    GROUP BY k, order_id
)
SELECT k, count(order_id) AS n_orders, avg(hits / k) AS mean_precision, avg(hits / n_true) AS mean_recall,
       avg(ndcg) AS mean_ndcg
FROM (VALUES (1), (5), (10), (20)) lengths(k)
LEFT JOIN per_order USING (k)
GROUP BY k
