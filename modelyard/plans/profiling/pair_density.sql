WITH cells AS (
    SELECT
        flower_id, species,
        unnest([1, 2, 3, 4]) AS place,
        unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure,
        unnest([sepal_length, sepal_width, petal_length, petal_width]) AS x
    FROM flowers
    WHERE species IS NOT NULL AND isfinite(sepal_length + sepal_width + petal_length + petal_width)
),
ranged AS (SELECT *, min(x) OVER (PARTITION BY place) AS lo, max(x) OVER (PARTITION BY place) AS hi FROM cells),
binned AS (SELECT *, if(lo = hi, 0, least(floor(20 * (x - lo) / (hi - lo) + 1e-9), 19))::INT AS bin FROM ranged)
SELECT a.measure AS x_measure, b.measure AS y_measure, a.species, a.bin AS x_bin, b.bin AS y_bin, count(*) AS n_rows
FROM binned a JOIN binned b ON a.flower_id = b.flower_id AND a.place < b.place
GROUP BY ALL
