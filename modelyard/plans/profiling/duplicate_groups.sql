WITH repeated AS (
    SELECT min(passenger_id) AS first_id, count(*) AS n_rows
    FROM passengers
    GROUP BY
        survived, pclass, sex, if(isnan(age), NULL, age), sibsp, parch, if(isnan(fare), NULL, fare), embarked, deck,
        alone
    HAVING n_rows > 1
)
SELECT
    *,
    row_number() OVER (ORDER BY n_rows DESC, first_id) AS place,
    (sum(n_rows - 1) OVER ())::BIGINT AS total_duplicates
FROM repeated
