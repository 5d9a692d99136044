WITH
{{ ages_and_fares }},
curves AS (
    SELECT column_name, min(x) AS lo, max(x) - min(x) AS span, stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM ages_and_fares GROUP BY column_name HAVING span > 0
),
grid AS (
    SELECT *, lo - span / 2 + 2 * span * grid_index / 999 AS point
    FROM (SELECT *, unnest(range(1000))::INT AS grid_index FROM curves)
)
SELECT column_name, grid_index, point AS x, avg(exp(-pow((point - v.x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN ages_and_fares v USING (column_name)
GROUP BY column_name, grid_index, point
