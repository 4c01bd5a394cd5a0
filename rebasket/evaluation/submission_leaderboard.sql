WITH faults AS (
    SELECT submission, count(*) AS n_rows, count(*) FILTER (NOT is_valid) AS n_invalid,
           count(*) FILTER (eval_set IS DISTINCT FROM 'train') AS n_stray
    FROM $parse_submitted_baskets
    LEFT JOIN shop_orders USING (order_id)
    GROUP BY submission
), results AS (
    SELECT submission, n_rows, n_invalid, n_stray, count(*) FILTER (NOT answered) AS n_unanswered,
           avg(f1) AS mean_f1, stddev_samp(f1) / sqrt(count(*)) AS f1_std_error
    FROM faults
    LEFT JOIN $submission_order_f1 USING (submission)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN mean_f1 IS NOT NULL THEN (
           SELECT 1 + count(*) FROM results rival WHERE round(rival.mean_f1, 9) > round(own.mean_f1, 9)
       )::INT END AS place
FROM results own
