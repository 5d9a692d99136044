WITH mixes AS (
    SELECT
        run_id, step,
        [avg((candidate = 0)::INT), avg((candidate = 1)::INT), avg((candidate = 2)::INT), avg((candidate = 3)::INT)]
            AS mix
    FROM (SELECT DISTINCT * FROM policy_samples WHERE isfinite(reward) AND candidate BETWEEN 0 AND 3)
    GROUP BY ALL
),
paired AS (SELECT *, lag(mix) OVER (PARTITION BY run_id ORDER BY step) AS previous FROM mixes)
SELECT run_id, step, list_distance(mix, previous) AS step_change FROM paired WHERE previous IS NOT NULL
