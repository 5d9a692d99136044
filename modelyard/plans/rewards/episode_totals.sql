WITH
{{ episodes }},
unfinished AS (FROM steps ANTI JOIN episodes USING (run_id, episode))
SELECT run_id, episode, n_steps, total_reward, outcome FROM episodes
UNION ALL
SELECT run_id, episode, count(*), sum(reward), 'incomplete' FROM unfinished GROUP BY run_id, episode
