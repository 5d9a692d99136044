WITH
{{ tidy_passengers }},
used AS (FROM tidy_passengers WHERE label IS NOT NULL AND pclass IS NOT NULL AND sex IN ('female', 'male'))
SELECT pclass, avg(label) FILTER (sex = 'female') AS female_rate, avg(label) FILTER (sex = 'male') AS male_rate
FROM used
GROUP BY pclass
