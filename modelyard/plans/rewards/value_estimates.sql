WITH
{{ episodes }},
{{ returns }},
states AS (SELECT run_id, state, avg(discounted_return) AS mean_state_value FROM returns GROUP BY ALL)
SELECT run_id, state, action, count(*) AS n_visits, avg(discounted_return) AS action_value, mean_state_value
FROM returns JOIN states USING (run_id, state)
GROUP BY ALL
