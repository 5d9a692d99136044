WITH
{{ tidy_passengers }},
cells AS (
    UNPIVOT (SELECT label, COLUMNS(['pclass', 'age', 'sibsp', 'parch', 'fare'])::DOUBLE FROM tidy_passengers)
    ON pclass, age, sibsp, parch, fare INTO NAME feature VALUE left_max
),
counts AS (SELECT feature, left_max, count(*) AS n, sum(label) AS ones FROM cells WHERE label IS NOT NULL GROUP BY ALL),
sides AS (
    SELECT
        feature, left_max,
        (left_max + lead(left_max) OVER up_to) / 2 AS threshold,
        (sum(n) OVER up_to)::BIGINT AS n_left,
        (sum(n) OVER whole)::BIGINT - n_left AS n_right,
        [
            sum(ones) OVER whole / (n_left + n_right),
            sum(ones) OVER up_to / n_left,
            (sum(ones) OVER whole - sum(ones) OVER up_to) / n_right
        ] AS shares,
        [1, -n_left / (n_left + n_right), -n_right / (n_left + n_right)] AS weights
    FROM counts
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY left_max)
)
SELECT
    * EXCLUDE (shares, weights),
    list_dot_product(weights, [2 * p * (1 - p) FOR p IN shares]) AS gini_gain,
    list_dot_product(weights, [if(p IN (0, 1), 0, -p * log2(p) - (1 - p) * log2(1 - p)) FOR p IN shares])
        AS entropy_gain
FROM sides
WHERE n_right > 0
