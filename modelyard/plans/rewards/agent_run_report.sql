WITH
{{ episodes }},
compared AS (SELECT *, max(total_reward) OVER (PARTITION BY run_id) AS best FROM episodes)
SELECT
    run_id, algorithm, environment,
    count(*) AS n_episodes,
    avg(total_reward) AS mean_reward,
    stddev_pop(total_reward) AS std_reward,
    avg(total_reward) FILTER (recency <= 100) AS recent_mean,
    avg((last_reward > 0)::INT) AS success_rate,
    min(episode) FILTER (total_reward >= best - 1e-9) AS best_episode,
    CASE WHEN isfinite(solved_reward) THEN recent_mean >= solved_reward - 1e-9 END AS solved
FROM compared LEFT JOIN training_runs USING (run_id)
GROUP BY run_id, algorithm, environment, solved_reward
