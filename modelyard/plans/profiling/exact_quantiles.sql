WITH names AS (SELECT unnest(['l_extendedprice', 'l_quantity', 'l_discount']) AS column_name),
cells AS (
    FROM (UNPIVOT lineitem ON l_extendedprice, l_quantity, l_discount INTO NAME column_name VALUE x) WHERE isfinite(x)
)
SELECT
    column_name,
    unnest([0, 25, 50, 75, 100]) AS pct,
    count(x) AS n,
    unnest(quantile_cont(x, [0, 0.25, 0.5, 0.75, 1])) AS quantile_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
