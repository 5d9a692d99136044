stripped_passengers AS (
    SELECT
        *,
        regexp_replace(survived, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS label_text,
        lower(regexp_replace(sex, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS sex_text,
        lower(regexp_replace(embarked, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS port_text
    FROM passengers
),
tidy_passengers AS (
    SELECT
        passenger_id, pclass, sibsp, parch,
        if(isfinite(age), age, NULL) AS age,
        if(isfinite(fare), fare, NULL) AS fare,
        if(sex_text IN ('', 'nan'), NULL, sex_text) AS sex,
        if(port_text IN ('', 'nan'), NULL, port_text) AS embarked,
        CASE
            WHEN regexp_full_match(label_text, '[+-]?(0+\.?0*|\.0+)') THEN 0
            WHEN regexp_full_match(label_text, '\+?0*1(\.0*)?') THEN 1
        END AS label
    FROM stripped_passengers
)
