WITH targets AS (
    SELECT DISTINCT order_id, user_id, order_number FROM $user_lines WHERE eval_set = 'prior' AND order_number >= 2
), candidates AS (
    SELECT t.order_id, l.product_id, 100 * count(*) > 22::BIGINT * (t.order_number - 1) AS chosen
    FROM targets t
    JOIN $user_lines l ON l.user_id = t.user_id AND l.order_number < t.order_number
    GROUP BY t.order_id, t.order_number, l.product_id
), per_order AS (
    SELECT order_number, count(product_id) AS known, count(*) FILTER (chosen) AS kept, count(bought) AS repeated,
           count(bought) FILTER (chosen) AS hits
    FROM targets
    LEFT JOIN candidates USING (order_id)
    LEFT JOIN (SELECT DISTINCT order_id, product_id, true AS bought FROM prior_lines) USING (order_id, product_id)
    GROUP BY order_id, order_number
)
SELECT order_number, count(*) AS n_orders, sum(known)::BIGINT AS n_candidates, sum(kept)::BIGINT AS n_predicted,
       sum(repeated)::BIGINT AS n_true, sum(hits)::BIGINT AS n_hits,
       avg(CASE WHEN repeated + kept = 0 THEN 1 ELSE 2 * hits / (repeated + kept) END) AS mean_f1
FROM per_order
GROUP BY order_number
