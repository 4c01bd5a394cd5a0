-- Every qualifying pair of users. The job may miss a few of them, but returns no other.
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n
    FROM (SELECT DISTINCT user_id, product_id FROM $user_lines)
    QUALIFY n >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, a.n AS n_a, b.n AS n_b, count(*) AS n_common,
       n_common / (n_a + n_b - n_common) AS jaccard
FROM entries a
JOIN entries b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n
HAVING jaccard >= 0.5
