WITH cells AS (
    SELECT
        flower_id, species, unnest([1, 2, 3, 4]) AS place,
        unnest([if(isfinite(v), v, NULL) FOR v IN [sepal_length, sepal_width, petal_length, petal_width]]) AS x
    FROM flowers
),
ranged AS (SELECT *, min(x) OVER (PARTITION BY place) AS lo, max(x) OVER (PARTITION BY place) AS hi FROM cells),
scaled AS (
    SELECT flower_id, species, list((x - lo) / if(lo = hi, 1, hi - lo) ORDER BY place) AS v FROM ranged GROUP BY ALL
)
SELECT flower_id, v[1] AS sepal_length, v[2] AS sepal_width, v[3] AS petal_length, v[4] AS petal_width, species
FROM scaled
