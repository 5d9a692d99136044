WITH
{{ tidy_passengers }},
numbers AS (SELECT passenger_id, pclass, age, sibsp, parch, fare, label FROM tidy_passengers)
SELECT * FROM numbers WHERE COLUMNS(*) IS NOT NULL
