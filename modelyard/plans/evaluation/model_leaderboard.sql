WITH
{{ outputs }},
{{ class_metrics }},
kinds AS (SELECT experiment_id, bool_and(len(probs) = 2) AS is_binary FROM tested GROUP BY ALL),
weighted AS (
    SELECT
        *,
        if(is_binary, (class_index = 1)::INT, support / sum(support) OVER (PARTITION BY experiment_id, model)) AS weight
    FROM class_metrics JOIN kinds USING (experiment_id)
),
scores AS (
    SELECT
        experiment_id, model, sum(n_correct) / sum(support) AS accuracy,
        sum(precision * weight) AS precision, sum(recall * weight) AS recall, sum(f1 * weight) AS f1
    FROM weighted GROUP BY ALL
),
placed AS (
    SELECT
        *,
        (accuracy + precision + recall + f1) / 4 AS overall,
        row_number() OVER (PARTITION BY experiment_id ORDER BY round(overall, 10) DESC, model)::INT AS place
    FROM scores
),
ranks AS (
    SELECT *, [
        row_number() OVER (PARTITION BY experiment_id ORDER BY round(accuracy, 10) DESC, place),
        row_number() OVER (PARTITION BY experiment_id ORDER BY round(precision, 10) DESC, place),
        row_number() OVER (PARTITION BY experiment_id ORDER BY round(recall, 10) DESC, place),
        row_number() OVER (PARTITION BY experiment_id ORDER BY round(f1, 10) DESC, place)
    ] AS by_metric
    FROM placed
)
SELECT
    * EXCLUDE (by_metric),
    list_where(['accuracy', 'precision', 'recall', 'f1'], [own = 1 FOR own IN by_metric]) AS best_at
FROM ranks
