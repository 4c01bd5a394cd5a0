WITH shaped AS (
    SELECT line_id, string_split(replace(raw_line, '"', ''), ',') AS f
    FROM orders_csv
    WHERE line_no > 1
      AND file_name IN (
          SELECT file_name FROM orders_csv
          WHERE line_no = 1
            AND raw_line = 'order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order'
      )
      AND regexp_full_match(raw_line || ',', '(("[^",]*"|[^",]*),){7}')
      AND regexp_full_match(replace(raw_line, '"', ''), '\d+,\d+,(prior|train|test),\d+,\d*,\d*,(\d+(\.\d+)?)?')
)
SELECT line_id,
       try_cast(f[1] AS BIGINT) AS order_id,
       try_cast(f[2] AS BIGINT) AS user_id,
       CASE f[3] WHEN 'prior' THEN 0 WHEN 'train' THEN 1 ELSE 2 END AS eval_set,
       try_cast(f[4] AS INT) AS order_number,
       try_cast(f[5] AS INT) AS order_dow,
       try_cast(f[6] AS INT) AS order_hour_of_day,
       try_cast(f[7] AS DOUBLE) AS days_since_prior_order
FROM shaped
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_number IS NOT NULL
  AND (f[5] = '' OR order_dow <= 6) AND (f[6] = '' OR order_hour_of_day <= 23)
