WITH
{{ complete_images }},
cells AS (
    SELECT image_id, label, generate_subscripts(pixels, 1) AS pixel, unnest(pixels) / 255 AS x FROM complete_images
),
weights AS (SELECT label AS class, pixel, avg(x) AS w FROM cells WHERE label IS NOT NULL GROUP BY ALL),
logits AS (
    SELECT image_id, label, class, sum(w * x - w * w / 2) AS logit FROM cells JOIN weights USING (pixel) GROUP BY ALL
),
shifted AS (SELECT *, logit - max(logit) OVER (PARTITION BY image_id) AS z FROM logits),
normalised AS (SELECT *, z - ln(sum(exp(z)) OVER (PARTITION BY image_id)) AS log_p FROM shifted)
SELECT
    image_id,
    list(exp(log_p) ORDER BY class) AS probs,
    first(class ORDER BY logit DESC, class) AS prediction,
    -max(log_p) FILTER (class = label) AS loss
FROM normalised
GROUP BY image_id
