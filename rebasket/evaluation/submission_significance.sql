WITH scores AS $submission_order_f1, best AS (
    SELECT submission FROM scores GROUP BY submission ORDER BY round(avg(f1), 9) DESC, submission LIMIT 1
)
SELECT own.submission, top.submission AS leader,
       count(*) FILTER (own.f1 > top.f1) AS n_wins,
       count(*) FILTER (own.f1 < top.f1) AS n_losses,
       avg(top.f1 - own.f1) AS f1_gap,
       stddev_samp(top.f1 - own.f1) / sqrt(count(*)) AS gap_std_error,
       coalesce(f1_gap > 1.96 * gap_std_error, false) AS is_behind
FROM scores own
JOIN (FROM scores SEMI JOIN best USING (submission)) top USING (order_id)
GROUP BY own.submission, top.submission
