WITH
{{ ages_and_fares }},
rules(rule, column_name) AS (
    VALUES ('age_negative', 'age'), ('age_over_100', 'age'), ('fare_negative', 'fare'), ('fare_zero', 'fare')
)
SELECT
    rule,
    count(x) AS n_checked,
    min(x) AS min_value,
    max(x) AS max_value,
    count(*) FILTER (CASE rule WHEN 'age_over_100' THEN x > 100 WHEN 'fare_zero' THEN x = 0 ELSE x < 0 END)
        AS n_violations,
    n_violations = 0 AS passed
FROM rules LEFT JOIN ages_and_fares USING (column_name)
GROUP BY rule
