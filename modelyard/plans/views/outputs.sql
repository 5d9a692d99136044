outputs AS (
    SELECT DISTINCT
        experiment_id, model, split, epoch, example_id, label, probs,
        list_position(probs, list_max(probs)) - 1 AS prediction,
        -ln(greatest(probs[label + 1], 1e-15)) AS loss
    FROM model_outputs
    WHERE label >= 0 AND label < len(probs) AND len(list_filter(probs, lambda p: isfinite(p))) = len(probs)
),
tested AS (SELECT * FROM outputs WHERE split = 'test')
