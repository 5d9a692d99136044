SELECT
    flower_id,
    [if(isfinite(x), x, NULL) FOR x IN [sepal_length, sepal_width, petal_length, petal_width]] AS features,
    CASE species WHEN 'albrisa' THEN 0 WHEN 'corvella' THEN 1 WHEN 'tessandra' THEN 2 END AS label
FROM flowers
