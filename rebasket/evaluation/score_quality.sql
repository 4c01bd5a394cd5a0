WITH ranked AS (
    SELECT score, label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM $frequency_scores
    WHERE eval_set = 'train'
)
SELECT count(*) AS n_candidates,
       count(*) FILTER (label = 1) AS n_positive,
       avg(-ln(greatest(CASE label WHEN 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss,
       avg((score - label) ^ 2) AS brier,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * (n_candidates - n_positive), 0) AS roc_auc
FROM ranked
