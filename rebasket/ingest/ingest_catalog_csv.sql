WITH layouts(folder, header, pattern) AS (
    VALUES ('products', 'product_id,product_name,aisle_id,department_id',
            '("\d+"|\d+),("(?:[^"]|"")*"|[^",]*),("\d*"|\d*),("\d*"|\d*)'),
           ('aisles', 'aisle_id,aisle', '("\d+"|\d+),("(?:[^"]|"")*"|[^",]*)()()'),
           ('departments', 'department_id,department', '("\d+"|\d+),("(?:[^"]|"")*"|[^",]*)()()')
), files AS (
    SELECT file_name, folder, '\A' || pattern || '\z' AS pattern
    FROM catalog_csv
    JOIN layouts ON folder = split_part(file_name, '/', 1) AND line_no = 1 AND raw_line = header
), shaped AS (
    SELECT line_id, folder,
           trim(regexp_extract(raw_line, pattern, 1), '"') AS id_text,
           regexp_extract(raw_line, pattern, 2) AS name_text,
           trim(regexp_extract(raw_line, pattern, 3), '"') AS aisle_text,
           trim(regexp_extract(raw_line, pattern, 4), '"') AS department_text
    FROM catalog_csv
    JOIN files USING (file_name)
    WHERE line_no > 1 AND regexp_matches(raw_line, pattern)
)
SELECT line_id, folder,
       try_cast(id_text AS BIGINT) AS entry_id,
       nullif(CASE WHEN name_text[1] = '"' THEN replace(name_text[2:-2], '""', '"') ELSE name_text END, '')
           AS entry_name,
       try_cast(aisle_text AS BIGINT) AS aisle_id,
       try_cast(department_text AS BIGINT) AS department_id
FROM shaped
WHERE entry_id IS NOT NULL
  AND (aisle_text = '' OR aisle_id IS NOT NULL) AND (department_text = '' OR department_id IS NOT NULL)
