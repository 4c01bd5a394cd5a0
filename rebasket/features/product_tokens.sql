-- Each product with the distinct tokens of its name.
SELECT *,
       list_distinct(list_filter(
           regexp_split_to_array(coalesce(product_name, ''), '[\t-\r\x1c-\x1f\x85\pZ]'), lambda token: token <> ''
       )) AS tokens
FROM products
