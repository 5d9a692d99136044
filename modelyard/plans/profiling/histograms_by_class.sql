WITH
{{ tidy_passengers }},
ages AS (
    SELECT unnest(['all', ['died', 'survived'][label + 1]]) AS cohort, age FROM tidy_passengers WHERE age IS NOT NULL
),
ranges AS (
    SELECT
        cohort, count(*) AS n,
        min(age) - if(min(age) = max(age), 0.5, 0) AS lo,
        max(age) + if(min(age) = max(age), 0.5, 0) AS hi
    FROM ages WHERE cohort IS NOT NULL GROUP BY cohort
),
counts AS (
    SELECT cohort, least(floor(30 * (age - lo) / (hi - lo) + 1e-9), 29)::INT AS bin, count(*) AS found
    FROM ages JOIN ranges USING (cohort) GROUP BY ALL
),
bins AS (SELECT *, (hi - lo) / 30 AS width, unnest(range(30))::INT AS bin FROM ranges)
SELECT cohort, bin, lo + bin * width AS lower_edge, width, coalesce(found, 0) AS n_rows, n_rows / (width * n) AS density
FROM bins LEFT JOIN counts USING (cohort, bin)
