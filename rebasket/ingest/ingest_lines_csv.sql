WITH shaped AS (
    SELECT line_id, split_part(file_name, '/', 1) AS folder, string_split(replace(raw_line, '"', ''), ',') AS f
    FROM lines_csv
    WHERE line_no > 1
      AND file_name IN (
          SELECT file_name FROM lines_csv
          WHERE line_no = 1 AND raw_line = 'order_id,product_id,add_to_cart_order,reordered'
      )
      AND regexp_full_match(raw_line || ',', '(("\d*"|\d*),){4}')
)
SELECT line_id, folder,
       try_cast(f[1] AS BIGINT) AS order_id,
       try_cast(f[2] AS BIGINT) AS product_id,
       try_cast(f[3] AS INT) AS add_to_cart_order,
       try_cast(f[4] AS INT) AS reordered
FROM shaped
WHERE folder IN ('prior', 'train') AND order_id IS NOT NULL AND product_id IS NOT NULL
  AND (f[3] = '' OR add_to_cart_order IS NOT NULL) AND (f[4] = '' OR reordered <= 1)
