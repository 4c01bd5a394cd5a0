WITH baskets AS (
    SELECT *, lag(product_ids) OVER (PARTITION BY user_id ORDER BY place) AS previous_ids FROM $basket_positions
), debuts AS (
    SELECT user_id, min(place) AS place
    FROM (SELECT user_id, place, unnest(product_ids) AS product_id FROM baskets)
    GROUP BY user_id, product_id
)
SELECT order_id, user_id,
       len(product_ids) AS n_products,
       (SELECT count(*) FROM debuts d WHERE d.user_id = b.user_id AND d.place = b.place) AS n_new,
       CASE WHEN place > 1 THEN len(list_intersect(product_ids, previous_ids)) END AS n_from_previous,
       2 * n_from_previous / (n_products + len(previous_ids)) AS f1_previous
FROM baskets b
