WITH
{{ episodes }},
{{ returns }}
SELECT run_id, episode, step, discounted_return FROM returns
