WITH
{{ tidy_passengers }},
used AS (FROM tidy_passengers WHERE label IS NOT NULL),
sex_mode AS (SELECT sex FROM used WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1),
port_mode AS (
    SELECT embarked FROM used WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1
),
filled AS (
    SELECT
        passenger_id, label,
        coalesce(pclass, median(pclass::DOUBLE) OVER (), 0) AS pclass,
        coalesce(age, median(age) OVER (), 0) AS age,
        coalesce(sibsp, median(sibsp::DOUBLE) OVER (), 0) AS sibsp,
        coalesce(parch, median(parch::DOUBLE) OVER (), 0) AS parch,
        coalesce(fare, median(fare) OVER (), 0) AS fare,
        coalesce(sex, (FROM sex_mode), 'unknown') AS sex,
        coalesce(embarked, (FROM port_mode), 'unknown') AS embarked
    FROM used
),
listed AS (
    SELECT *, list_sort(list(DISTINCT sex) OVER ()) AS sexes, list_sort(list(DISTINCT embarked) OVER ()) AS ports
    FROM filled
)
SELECT
    * EXCLUDE (sexes, ports),
    [(known = sex)::INT FOR known IN sexes] AS sex_flags,
    [(known = embarked)::INT FOR known IN ports] AS embarked_flags
FROM listed
