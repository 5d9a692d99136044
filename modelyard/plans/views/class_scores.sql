class_scores AS (
    SELECT experiment_id, model, label, (generate_subscripts(probs, 1) - 1)::INT AS class_index, unnest(probs) AS score
    FROM tested
)
