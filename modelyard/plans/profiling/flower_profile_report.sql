WITH measures AS (SELECT unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure),
cells AS (
    FROM (UNPIVOT flowers ON sepal_length, sepal_width, petal_length, petal_width INTO NAME measure VALUE x)
    WHERE isfinite(x)
),
described AS (
    SELECT
        measure, count(x) AS n_present, (SELECT count(*) FROM flowers) - count(x) AS n_missing,
        avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value, count(*) FILTER (x < 0) AS n_negative,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM measures LEFT JOIN cells USING (measure)
    GROUP BY measure
),
counted AS (
    SELECT *, (
        SELECT count(*) FROM cells
        WHERE cells.measure = described.measure AND x NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
    ) AS n_outliers
    FROM described
)
SELECT *, 100 * n_outliers / nullif(n_present + n_missing, 0) AS outlier_pct FROM counted
