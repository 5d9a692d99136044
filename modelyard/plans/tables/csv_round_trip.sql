SELECT * REPLACE (
    nullif(full_name, '') AS full_name,
    nullif(survived, '') AS survived,
    nullif(sex, '') AS sex,
    if(isnan(age), NULL, age) AS age,
    if(isnan(fare), NULL, fare) AS fare,
    nullif(embarked, '') AS embarked,
    nullif(who, '') AS who,
    nullif(deck, '') AS deck,
    nullif(embark_town, '') AS embark_town
)
FROM passengers
