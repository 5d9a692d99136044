WITH
{{ outputs }},
{{ class_metrics }},
averaged AS (
    SELECT
        experiment_id, model,
        sum(support)::BIGINT AS n,
        sum(n_correct) / n AS accuracy,
        avg(recall) FILTER (support > 0) AS balanced_accuracy,
        avg(precision) AS macro_precision,
        avg(recall) AS macro_recall,
        avg(f1) AS macro_f1,
        sum(precision * support) / n AS weighted_precision,
        sum(recall * support) / n AS weighted_recall,
        sum(f1 * support) / n AS weighted_f1,
        2 * sum(n_correct) / sum(support + n_predicted) AS micro_f1,
        sum(support * n_predicted) / (n * n) AS chance
    FROM class_metrics
    GROUP BY experiment_id, model
)
SELECT * EXCLUDE (chance), (accuracy - chance) / nullif(1 - chance, 0) AS kappa FROM averaged
