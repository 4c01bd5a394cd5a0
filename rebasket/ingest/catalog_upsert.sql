WITH winners AS (
    SELECT *
    FROM $ingest_catalog_csv
    JOIN catalog_csv USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY folder, entry_id ORDER BY exported_at DESC, line_id DESC) = 1
), new_products(product_id, product_name, aisle_id, department_id) AS (
    SELECT entry_id, entry_name, aisle_id, department_id FROM winners WHERE folder = 'products'
), new_aisles(aisle_id, aisle) AS (
    SELECT entry_id, entry_name FROM winners WHERE folder = 'aisles'
), new_departments(department_id, department) AS (
    SELECT entry_id, entry_name FROM winners WHERE folder = 'departments'
)
SELECT product_id, product_name, aisle_id, department_id, aisle, department,
       CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'inserted'
            WHEN product_id IN (SELECT product_id FROM (FROM new_products EXCEPT FROM products)) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (FROM new_products UNION ALL FROM products ANTI JOIN new_products USING (product_id))
LEFT JOIN (FROM new_aisles UNION ALL FROM aisles ANTI JOIN new_aisles USING (aisle_id)) USING (aisle_id)
LEFT JOIN (
    FROM new_departments UNION ALL FROM departments ANTI JOIN new_departments USING (department_id)
) USING (department_id)
