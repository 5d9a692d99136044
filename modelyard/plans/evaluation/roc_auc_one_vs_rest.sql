WITH
{{ outputs }},
{{ class_scores }},
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY experiment_id, model, class_index ORDER BY score)
            + (count(*) OVER (PARTITION BY experiment_id, model, class_index, score) - 1) / 2 AS mid_rank
    FROM class_scores
),
areas AS (
    SELECT
        experiment_id, model, class_index,
        count(*) FILTER (label = class_index) AS n_positive,
        count(*) FILTER (label <> class_index) AS n_negative,
        (sum(mid_rank) FILTER (label = class_index) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked
    GROUP BY experiment_id, model, class_index
)
SELECT
    *,
    avg(auc) OVER own AS macro_auc,
    sum(auc * n_positive) OVER own / sum(n_positive) FILTER (auc IS NOT NULL) OVER own AS weighted_auc
FROM areas
WINDOW own AS (PARTITION BY experiment_id, model)
