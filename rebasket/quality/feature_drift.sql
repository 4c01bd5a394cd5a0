WITH counts AS (
    SELECT feature, value, count(value) FILTER (eval_set = 1) AS train, count(value) FILTER (eval_set = 2) AS test
    FROM $feature_values
    GROUP BY ALL
), shares AS (
    SELECT *,
           sum(train) OVER up_to / nullif(sum(train) OVER whole, 0) AS train_share,
           sum(test) OVER up_to / nullif(sum(test) OVER whole, 0) AS test_share
    FROM counts
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, sum(train)::BIGINT AS n_train, sum(test)::BIGINT AS n_test,
       max(abs(train_share - test_share)) AS ks_distance
FROM shares
GROUP BY feature
