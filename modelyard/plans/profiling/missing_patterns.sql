WITH flags AS (
    SELECT passenger_id, COLUMNS(* EXCLUDE (passenger_id)) IS NULL
    FROM (SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM passengers)
),
gaps AS (FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (passenger_id)) INTO NAME name VALUE absent) WHERE absent),
worst AS (SELECT name, count(*) AS n FROM gaps GROUP BY name ORDER BY n DESC, name LIMIT 4),
lacking AS (
    SELECT passenger_id, string_agg(name, ',' ORDER BY n DESC, name) AS names
    FROM gaps JOIN worst USING (name) GROUP BY passenger_id
)
SELECT coalesce(names, '') AS pattern, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM passengers LEFT JOIN lacking USING (passenger_id)
GROUP BY 1
