WITH {{ episodes }}
SELECT
    run_id, episode,
    count(*) AS n_steps,
    max(step) AS last_step,
    sum(reward) AS total_reward,
    if(bool_or(terminated OR truncated), 'lost_step', 'no_end') AS reason
FROM steps ANTI JOIN episodes USING (run_id, episode)
GROUP BY run_id, episode
HAVING max(logged_at) + INTERVAL 12 HOUR < (SELECT max(logged_at) FROM transitions)
