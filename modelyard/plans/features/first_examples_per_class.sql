WITH
{{ complete_images }},
labelled AS (FROM complete_images WHERE label IS NOT NULL)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY image_id)::INT AS place, image_id, pixels
FROM labelled
QUALIFY place <= 2
