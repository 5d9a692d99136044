WITH
{{ episodes }},
recent AS (FROM episodes WHERE recency <= 100)
SELECT
    run_id,
    max(episode) AS last_episode,
    count(*)::INT AS window_size,
    avg(total_reward) AS recent_mean,
    CASE WHEN isfinite(solved_reward) THEN recent_mean >= solved_reward - 1e-9 END AS solved
FROM recent LEFT JOIN training_runs USING (run_id)
GROUP BY run_id, solved_reward
