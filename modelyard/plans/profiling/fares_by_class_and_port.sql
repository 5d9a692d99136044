WITH
{{ tidy_passengers }},
used AS (FROM tidy_passengers WHERE pclass IS NOT NULL AND embarked IS NOT NULL)
SELECT pclass, embarked, count(*) AS n_rows, count(fare) AS n_values, coalesce(sum(fare), 0) AS total, avg(fare) AS mean
FROM used
GROUP BY ALL
