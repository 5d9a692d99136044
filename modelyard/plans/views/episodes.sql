steps AS (SELECT DISTINCT * REPLACE (if(isfinite(reward), reward, 0) AS reward) FROM transitions),
marked_steps AS (
    SELECT
        *,
        min(step) FILTER ((terminated OR truncated) AND step >= 0) OVER (PARTITION BY run_id, episode) AS end_step
    FROM steps
),
complete_steps AS (
    SELECT * FROM marked_steps
    WHERE step BETWEEN 0 AND end_step
    QUALIFY count(*) OVER (PARTITION BY run_id, episode) = end_step + 1
),
episodes AS (
    SELECT
        run_id, episode,
        count(*) AS n_steps,
        sum(reward) AS total_reward,
        if(arg_max(terminated, step), 'terminated', 'truncated') AS outcome,
        arg_max(reward, step) AS last_reward,
        row_number() OVER (PARTITION BY run_id ORDER BY episode DESC) AS recency
    FROM complete_steps
    GROUP BY run_id, episode
)
