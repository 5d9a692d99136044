WITH distinct_rows AS (
    SELECT run_id, reward, copies FROM (SELECT *, count(*) AS copies FROM transitions GROUP BY ALL)
    UNION ALL
    SELECT run_id, reward, copies FROM (SELECT *, count(*) AS copies FROM policy_samples GROUP BY ALL)
)
SELECT
    run_id,
    CASE WHEN algorithm IS NULL THEN 'unregistered' WHEN count(copies) = 0 THEN 'silent' ELSE 'matched' END AS status,
    algorithm,
    coalesce(sum(copies), 0)::BIGINT AS n_rows,
    coalesce(sum(copies - 1), 0)::BIGINT AS n_repeats,
    count(*) FILTER (isfinite(reward)) AS n_rewards,
    avg(reward) FILTER (isfinite(reward)) AS mean_reward
FROM training_runs FULL JOIN distinct_rows USING (run_id)
GROUP BY run_id, algorithm
