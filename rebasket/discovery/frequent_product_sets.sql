WITH RECURSIVE entries AS (
    SELECT DISTINCT order_id, product_id, (SELECT count(DISTINCT order_id) FROM prior_lines) AS n_all FROM prior_lines
), occurrences AS (
    SELECT order_id, [product_id] AS product_ids, n_all
    FROM entries
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(20, n_all / 1000)
    UNION ALL
    SELECT o.order_id, list_append(o.product_ids, e.product_id), o.n_all
    FROM occurrences o
    JOIN entries e ON e.order_id = o.order_id AND e.product_id > o.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY o.product_ids, e.product_id) >= greatest(20, o.n_all / 1000)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS n_baskets, n_baskets / n_all AS support
FROM occurrences
GROUP BY product_ids, n_all
