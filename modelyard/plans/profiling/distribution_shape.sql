WITH
{{ ages_and_fares }},
names AS (SELECT unnest(['age', 'fare']) AS column_name)
SELECT
    column_name,
    count(x) AS n,
    coalesce(sum(x), 0) AS total,
    avg(x) AS mean,
    median(x) AS median,
    max(x) - min(x) AS value_range,
    stddev_samp(x) AS std,
    CASE WHEN n >= 3 THEN if(value_range = 0, 0, skewness(x)) END AS skewness,
    CASE WHEN n >= 4 THEN if(value_range = 0, 0, kurtosis(x)) END AS kurtosis
FROM names LEFT JOIN ages_and_fares USING (column_name)
GROUP BY column_name
