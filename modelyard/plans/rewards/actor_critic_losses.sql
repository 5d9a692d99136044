WITH advantages AS (
    SELECT
        run_id, log_prob,
        if(isfinite(reward), reward, 0) + 0.99 * if(terminated, 0, next_value) - state_value AS a,
        CASE WHEN isfinite(new_log_prob) THEN exp(new_log_prob - log_prob) END AS r
    FROM (SELECT DISTINCT * FROM transitions)
    WHERE isfinite(state_value) AND isfinite(next_value) AND isfinite(log_prob)
)
SELECT
    run_id,
    count(*) AS n_steps,
    avg(a) AS mean_advantage,
    -avg(log_prob * a) AS actor_loss,
    avg(a * a) AS critic_loss,
    avg(least(r * a, least(greatest(r, 0.8), 1.2) * a)) FILTER (r IS NOT NULL) AS clipped_objective,
    avg((r NOT BETWEEN 0.8 AND 1.2)::INT) AS clipped_share
FROM advantages
GROUP BY run_id
