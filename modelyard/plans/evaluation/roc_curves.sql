WITH
{{ outputs }},
{{ class_scores }},
points AS (
    SELECT DISTINCT
        experiment_id, model, class_index,
        dense_rank() OVER at_least AS point_no,
        score AS threshold,
        count(*) FILTER (label <> class_index) OVER at_least / count(*) FILTER (label <> class_index) OVER curve AS fpr,
        count(*) FILTER (label = class_index) OVER at_least / count(*) FILTER (label = class_index) OVER curve AS tpr
    FROM class_scores
    WINDOW
        curve AS (PARTITION BY experiment_id, model, class_index),
        at_least AS (PARTITION BY experiment_id, model, class_index ORDER BY score DESC)
    QUALIFY count(DISTINCT label = class_index) OVER curve = 2
)
SELECT * FROM points
UNION ALL
SELECT DISTINCT experiment_id, model, class_index, 0, NULL, 0, 0 FROM points
