WITH people AS (
    SELECT * REPLACE (if(isfinite(age), age, NULL) AS age, if(isfinite(fare), fare, NULL) AS fare) FROM passengers
),
members AS (
    SELECT 'nested' AS cohort, * FROM people WHERE pclass = 3 AND age > 40 AND (fare > 15 OR sibsp > 1)
    UNION ALL SELECT 'bound', * FROM people WHERE age >= 35 AND fare >= 130
    UNION ALL SELECT 'listed', * FROM people WHERE age IN (45, 52, 58) AND deck = 'B'
    UNION ALL SELECT 'not_listed', * FROM people WHERE deck IS DISTINCT FROM 'A'
    UNION ALL SELECT 'between', * FROM people WHERE fare BETWEEN 130 AND 150
    UNION ALL SELECT 'contains', * FROM people WHERE regexp_matches(full_name, '[sS][oO][nN]')
    UNION ALL SELECT 'prefix', * FROM people WHERE starts_with(full_name, 'J')
)
SELECT cohort, passenger_id, full_name FROM members
