WITH {{ outputs }},
bins AS (
    SELECT
        experiment_id, model,
        least(9, floor(10 * list_max(probs)))::INT AS bin,
        count(*) AS n_examples,
        avg(list_max(probs)) AS mean_confidence,
        avg((label = prediction)::DOUBLE) AS accuracy,
        avg(list_dot_product(probs, probs) - 2 * probs[label + 1] + 1) AS squared_error
    FROM tested
    WHERE list_min(probs) >= 0 AND list_max(probs) <= 1
    GROUP BY ALL
)
SELECT
    * EXCLUDE (squared_error),
    sum(abs(accuracy - mean_confidence) * n_examples) OVER own / sum(n_examples) OVER own AS calibration_error,
    sum(squared_error * n_examples) OVER own / sum(n_examples) OVER own AS brier
FROM bins
WINDOW own AS (PARTITION BY experiment_id, model)
