WITH numbers AS (
    UNPIVOT (SELECT COLUMNS(['pclass', 'age', 'sibsp', 'parch', 'fare'])::DOUBLE FROM passengers)
    ON COLUMNS(*) INTO NAME column_name VALUE x
),
texts AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (passenger_id, pclass, age, sibsp, parch, fare))::VARCHAR FROM passengers)
    ON COLUMNS(*) INTO NAME column_name VALUE x
),
described AS (
    SELECT
        column_name, count(*) AS n, count(DISTINCT x) AS n_distinct, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        max(x) AS max_value
    FROM numbers WHERE isfinite(x) GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        column_name, sum(copies)::BIGINT AS n, count(*) AS n_distinct,
        first(x ORDER BY copies DESC, x) AS top_value, max(copies) AS top_count
    FROM (SELECT column_name, x, count(*) AS copies FROM texts GROUP BY ALL) GROUP BY ALL
)
SELECT
    column_name,
    coalesce(n, 0) AS n_present,
    (SELECT count(*) FROM passengers) - coalesce(n, 0) AS n_missing,
    100 - 100 * coalesce(n, 0) / (SELECT nullif(count(*), 0) FROM passengers) AS missing_pct,
    coalesce(n_distinct, 0) AS n_distinct,
    mean, std, min_value, q1, median, q3, max_value, top_value, top_count
FROM (DESCRIBE passengers) LEFT JOIN described USING (column_name)
WHERE column_name <> 'passenger_id'
