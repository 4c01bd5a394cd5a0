WITH purchases AS (
    SELECT *, place - row_number() OVER (PARTITION BY user_id, product_id ORDER BY place) AS streak
    FROM (SELECT user_id, place, last_place, unnest(product_ids) AS product_id FROM $basket_positions)
), streaks AS (
    SELECT user_id, product_id, count(*) AS size, bool_or(place = last_place) AS is_current
    FROM purchases
    GROUP BY user_id, product_id, streak
)
SELECT user_id, product_id, sum(size)::BIGINT AS n_baskets, count(*) AS n_streaks, max(size) AS longest_streak,
       coalesce(max(size) FILTER (is_current), 0) AS current_streak
FROM streaks
GROUP BY user_id, product_id
