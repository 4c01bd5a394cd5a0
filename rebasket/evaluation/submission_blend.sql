WITH valid AS (
    FROM $parse_submitted_baskets WHERE is_valid
), voters AS (
    SELECT order_id, count(DISTINCT submission) AS n_voters
    FROM shop_orders
    LEFT JOIN valid USING (order_id)
    WHERE eval_set = 'train'
    GROUP BY order_id
), votes AS (
    SELECT order_id, product_id, count(DISTINCT submission) AS n_votes
    FROM (SELECT submission, order_id, unnest(product_ids) AS product_id FROM valid)
    GROUP BY ALL
)
SELECT order_id, n_voters,
       coalesce(string_agg(product_id, ' ' ORDER BY product_id) FILTER (2 * n_votes > n_voters), 'None') AS products
FROM voters
LEFT JOIN votes USING (order_id)
GROUP BY order_id, n_voters
