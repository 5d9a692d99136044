WITH
{{ tidy_passengers }},
predicted AS (
    SELECT label, CASE WHEN sex = 'female' THEN 1 WHEN age < 15 THEN 1 ELSE 0 END AS guess FROM tidy_passengers
)
SELECT
    count(*) AS n_rows,
    count(*) FILTER (guess = 1) AS n_predicted_alive,
    count(label) AS n_labelled,
    count(*) FILTER (guess = label) AS n_correct,
    avg((guess = label)::INT) AS accuracy
FROM predicted
