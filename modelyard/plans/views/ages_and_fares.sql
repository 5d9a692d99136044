ages_and_fares AS (
    SELECT 'age' AS column_name, passenger_id, age AS x FROM passengers WHERE isfinite(age)
    UNION ALL
    SELECT 'fare', passenger_id, fare FROM passengers WHERE isfinite(fare)
)
