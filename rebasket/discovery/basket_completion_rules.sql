WITH sets AS $frequent_product_sets, rules AS (
    SELECT list_filter(product_ids, lambda id: id <> consequent) AS antecedent, consequent, n_baskets
    FROM (SELECT *, unnest(product_ids) AS consequent FROM sets WHERE set_size > 1)
)
SELECT antecedent, consequent, rules.n_baskets,
       rules.n_baskets / cart.n_baskets AS confidence, confidence / single.support AS lift
FROM rules
JOIN sets cart ON cart.product_ids = antecedent
JOIN sets single ON single.product_ids = [consequent]
WHERE confidence >= 0.5
