WITH
{{ complete_images }},
intensities AS (SELECT x, count(*) AS n FROM (SELECT unnest(pixels)::DOUBLE AS x FROM complete_images) GROUP BY x),
ranged AS (
    SELECT
        *,
        if(count(*) OVER () = 1, 0.5, 0) AS padding,
        min(x) OVER () - padding AS lo,
        max(x) OVER () + padding AS hi
    FROM intensities
),
counts AS (SELECT least(floor(50 * (x - lo) / (hi - lo)), 49)::INT AS bin, sum(n) AS n FROM ranged GROUP BY ALL),
bins AS (SELECT DISTINCT lo, hi, unnest(range(50))::INT AS bin FROM ranged)
SELECT
    bin,
    lo + bin * (hi - lo) / 50 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
    coalesce(n, 0)::BIGINT AS n_pixels
FROM bins LEFT JOIN counts USING (bin)
