WITH
{{ biopsy_cells }},
fitted AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS std
    FROM biopsy_cells WHERE target IN (0, 1) GROUP BY feature
)
SELECT
    sample_id,
    coalesce(target IN (0, 1), false) AS used_in_fit,
    list((x - mean) / std ORDER BY feature) FILTER (mean IS NOT NULL) AS scaled
FROM biopsy_cells LEFT JOIN fitted USING (feature)
GROUP BY ALL
