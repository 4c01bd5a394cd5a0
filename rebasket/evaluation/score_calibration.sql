-- An isotonic fit at a point is the greatest, over starts up to it, of the least mean of a span that covers it.
WITH bins AS (
    SELECT least(100 * up_orders // n_earlier, 100)::INT AS score_pct, count(*) AS n_candidates,
           sum(label)::BIGINT AS n_positive
    FROM $frequency_scores
    WHERE eval_set = 'train'
    GROUP BY ALL
), spans AS (
    SELECT low.score_pct AS low, high.score_pct AS high,
           sum(high.n_positive) OVER so_far / sum(high.n_candidates) OVER so_far AS rate
    FROM bins low
    JOIN bins high ON low.score_pct <= high.score_pct
    WINDOW so_far AS (PARTITION BY low.score_pct ORDER BY high.score_pct)
), least_rates AS (
    SELECT score_pct, n_candidates, n_positive, min(rate) AS rate
    FROM bins
    JOIN spans ON score_pct BETWEEN low AND high
    GROUP BY score_pct, n_candidates, n_positive, low
)
SELECT score_pct, n_candidates, n_positive, n_positive / n_candidates AS observed_rate, max(rate) AS calibrated_rate
FROM least_rates
GROUP BY ALL
