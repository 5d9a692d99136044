WITH
{{ outputs }},
curves AS (
    SELECT
        experiment_id, model, epoch,
        avg(loss) FILTER (split = 'train') AS train_loss,
        avg(loss) FILTER (split = 'val') AS val_loss,
        avg((label = prediction)::INT) FILTER (split = 'train') AS train_accuracy,
        avg((label = prediction)::INT) FILTER (split = 'val') AS val_accuracy
    FROM outputs WHERE split IN ('train', 'val') GROUP BY ALL
),
marked AS (SELECT *, val_loss <= min(val_loss) OVER (PARTITION BY experiment_id, model) + 1e-9 AS lowest FROM curves)
SELECT
    * EXCLUDE (lowest),
    coalesce(epoch = min(epoch) FILTER (lowest) OVER (PARTITION BY experiment_id, model), false) AS is_best
FROM marked
