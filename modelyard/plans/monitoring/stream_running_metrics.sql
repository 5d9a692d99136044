WITH
{{ outputs }},
marked AS (SELECT *, label = prediction AS is_correct FROM outputs)
SELECT
    experiment_id, model, split, epoch,
    count(*) AS n_examples,
    count(*) FILTER (is_correct) AS n_correct,
    avg(loss) AS loss,
    avg(is_correct::INT) AS accuracy
FROM marked
GROUP BY ALL
