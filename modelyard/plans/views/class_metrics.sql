classes AS (SELECT DISTINCT experiment_id, model, unnest([label, prediction]) AS class_index FROM tested),
class_counts AS (
    SELECT
        experiment_id, model, class_index,
        count(*) FILTER (label = class_index) AS support,
        count(*) FILTER (prediction = class_index) AS n_predicted,
        count(*) FILTER (label = class_index AND prediction = class_index) AS n_correct
    FROM classes JOIN tested USING (experiment_id, model)
    GROUP BY ALL
),
class_metrics AS (
    SELECT
        *,
        n_correct / greatest(n_predicted, 1) AS precision,
        n_correct / greatest(support, 1) AS recall,
        2 * n_correct / (support + n_predicted) AS f1
    FROM class_counts
)
