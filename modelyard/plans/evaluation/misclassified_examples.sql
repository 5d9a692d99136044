WITH
{{ outputs }},
wrong AS (FROM tested WHERE label <> prediction)
SELECT
    experiment_id, model, epoch, example_id, label, prediction,
    probs[prediction + 1] AS confidence,
    probs[label + 1] AS label_prob,
    count(*) OVER (PARTITION BY experiment_id, model) AS n_wrong
FROM wrong
