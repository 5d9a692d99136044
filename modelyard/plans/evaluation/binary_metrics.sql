WITH
{{ outputs }},
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY experiment_id, model ORDER BY probs[2])
            + (count(*) OVER (PARTITION BY experiment_id, model, probs[2]) - 1) / 2 AS mid_rank
    FROM tested WHERE len(probs) = 2
)
SELECT
    experiment_id, model,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (sum(mid_rank * label) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
    avg(loss) AS log_loss
FROM ranked
GROUP BY experiment_id, model
