WITH
{{ episodes }},
smoothed AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY run_id) < 20 AS is_short,
        count(*) OVER latest AS covered,
        avg(total_reward) OVER latest AS mean
    FROM episodes
    WINDOW latest AS (PARTITION BY run_id ORDER BY episode ROWS 19 PRECEDING)
)
SELECT run_id, episode, if(is_short, 1, 20) AS window_size, if(is_short, total_reward, mean) AS mean_reward
FROM smoothed
WHERE is_short OR covered = 20
