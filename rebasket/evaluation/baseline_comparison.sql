WITH rules(rule_name) AS (
    VALUES ('nothing'), ('everything'), ('last_basket'), ('frequency')
), last_baskets AS (
    SELECT user_id, product_ids FROM $basket_positions WHERE place = last_place
), choices AS (
    SELECT rule_name, o.order_id, label,
           CASE rule_name WHEN 'everything' THEN product_id IS NOT NULL
                          WHEN 'last_basket' THEN list_contains(product_ids, product_id)
                          WHEN 'frequency' THEN 100 * up_orders > 22::BIGINT * n_earlier END AS chosen
    FROM rules
    JOIN shop_orders o ON o.eval_set = 'train'
    LEFT JOIN $frequency_scores s ON s.order_id = o.order_id
    LEFT JOIN last_baskets b ON b.user_id = o.user_id
), per_order AS (
    SELECT rule_name, count(*) FILTER (label = 1) AS n_true, count(*) FILTER (chosen) AS kept,
           count(*) FILTER (chosen AND label = 1) AS hits
    FROM choices
    GROUP BY rule_name, order_id
)
SELECT rule_name,
       coalesce(sum(kept), 0)::BIGINT AS n_predicted,
       coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg(CASE WHEN n_true + kept = 0 THEN 1 ELSE 2 * hits / (n_true + kept) END) AS mean_f1
FROM rules
LEFT JOIN per_order USING (rule_name)
GROUP BY rule_name
