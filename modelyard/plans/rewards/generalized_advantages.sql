WITH
{{ episodes }},
errors AS (
    SELECT run_id, episode, step, reward + 0.999 * if(terminated, 0, next_value) - state_value AS td_error
    FROM complete_steps
    QUALIFY bool_and(coalesce(isfinite(state_value) AND isfinite(next_value), false))
        OVER (PARTITION BY run_id, episode)
)
SELECT
    run_id, episode, here.step, here.td_error,
    sum(later.td_error * pow(0.999 * 0.98, later.step - here.step)) AS advantage
FROM errors here JOIN errors later USING (run_id, episode)
WHERE later.step >= here.step
GROUP BY ALL
