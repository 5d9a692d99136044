WITH
{{ tidy_passengers }},
members AS (
    SELECT label, unnest(['sex', 'pclass', 'overall']) AS factor, unnest([sex, pclass::VARCHAR, 'all']) AS category
    FROM tidy_passengers WHERE label IS NOT NULL
)
SELECT
    factor, category,
    count(*) FILTER (label = 0) AS n_died,
    count(*) FILTER (label = 1) AS n_survived,
    avg(label) AS survival_rate,
    (SELECT avg(label) FROM tidy_passengers) AS overall_rate
FROM members
WHERE category IS NOT NULL
GROUP BY factor, category
