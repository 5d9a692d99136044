WITH
{{ complete_images }},
matrices AS (SELECT image_id, [pixels[28 * r + 1:28 * r + 28] FOR r IN range(28)] AS m FROM complete_images)
SELECT
    image_id,
    [line[11:18] FOR line IN m[11:18]] AS centre,
    m[-1] AS last_row,
    [line[-14] FOR line IN m] AS middle_column,
    flatten([line[1:28:2] FOR line IN m[1:28:2]]) AS thumbnail
FROM matrices
