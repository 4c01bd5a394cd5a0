WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM (SELECT DISTINCT order_id, product_id FROM prior_lines)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       n_both / n_a AS confidence_ab, n_both / n_b AS confidence_ba,
       n_both * (SELECT count(DISTINCT order_id) FROM prior_lines) / (n_a * n_b) AS lift
FROM entries a
JOIN entries b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING n_both >= 5
