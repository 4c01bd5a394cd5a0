SELECT folder, order_id, product_id, line_id, add_to_cart_order, reordered,
       count(*) OVER (PARTITION BY folder, order_id, product_id) AS n_versions
FROM $ingest_lines_csv
JOIN lines_csv USING (line_id)
QUALIFY row_number() OVER (PARTITION BY folder, order_id, product_id ORDER BY exported_at DESC, line_id DESC) = 1
