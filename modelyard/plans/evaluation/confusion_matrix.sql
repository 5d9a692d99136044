WITH
{{ outputs }},
{{ class_metrics }},
cells AS (
    SELECT experiment_id, model, a.class_index AS label, b.class_index AS prediction, a.support
    FROM class_counts a JOIN class_counts b USING (experiment_id, model)
)
SELECT
    experiment_id, model, label, prediction,
    count(example_id) AS n_rows,
    count(example_id) / greatest(any_value(support), 1) AS row_share
FROM cells LEFT JOIN tested USING (experiment_id, model, label, prediction)
GROUP BY ALL
