WITH cut AS (
    SELECT *,
           list_filter(regexp_split_to_array(products, '[\t-\r\x1c-\x1f\x85\pZ]'), lambda token: token <> '') AS tokens,
           list_transform(
               tokens, lambda token: CASE WHEN regexp_full_match(token, '[0-9]+') THEN try_cast(token AS BIGINT) END
           ) AS ids
    FROM submitted_baskets
)
SELECT submission, order_id,
       coalesce(products = 'None' OR (len(tokens) > 0 AND list_count(ids) = len(tokens)), false) AS is_valid,
       CASE WHEN is_valid THEN list_sort(list_distinct(ids)) END AS product_ids
FROM cut
