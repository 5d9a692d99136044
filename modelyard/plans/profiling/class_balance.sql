WITH classes AS (
    SELECT 'flowers' AS dataset, species AS class_name FROM flowers
    UNION ALL SELECT 'biopsies', target::VARCHAR FROM biopsies
    UNION ALL SELECT 'garment_images', label::VARCHAR FROM garment_images
    UNION ALL SELECT 'emotion_texts', label::VARCHAR FROM emotion_texts
),
counts AS (SELECT *, count(*) AS n_rows FROM classes WHERE class_name IS NOT NULL GROUP BY ALL)
SELECT
    *,
    n_rows / sum(n_rows) OVER own AS share,
    count(*) OVER own AS n_classes,
    min(n_rows) OVER own AS smallest,
    max(n_rows) OVER own AS largest,
    coalesce(round(stddev_samp(n_rows) OVER own, 9) < 1, false) AS balanced
FROM counts
WINDOW own AS (PARTITION BY dataset)
