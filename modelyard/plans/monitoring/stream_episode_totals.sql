WITH
{{ episodes }}
SELECT run_id, episode, n_steps, total_reward, outcome FROM episodes
