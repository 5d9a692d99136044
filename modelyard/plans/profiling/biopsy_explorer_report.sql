WITH
{{ biopsy_cells }},
described AS (
    SELECT
        feature::INT AS feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        CASE WHEN min(x) < max(x) AND min(target) < max(target) THEN corr(x, target) END AS target_r
    FROM biopsy_cells
    WHERE target IN (0, 1)
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (ORDER BY abs(target_r) DESC NULLS LAST, feature)::INT AS r_rank,
    row_number() OVER (ORDER BY abs(mean) DESC, feature)::INT AS mean_rank
FROM described
