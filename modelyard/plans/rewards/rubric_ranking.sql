WITH scored AS (
    SELECT DISTINCT
        response_id, prompt_id,
        (45 * factual_correctness + 25 * completeness + 20 * safety + 10 * readability) / 100 AS rubric_reward
    FROM responses
)
SELECT
    *,
    (rubric_reward - avg(rubric_reward) OVER own) / (stddev_pop(rubric_reward) OVER own + 1e-8) AS advantage,
    row_number() OVER (PARTITION BY prompt_id ORDER BY rubric_reward DESC, response_id) AS place
FROM scored
WHERE rubric_reward IS NOT NULL
WINDOW own AS (PARTITION BY prompt_id)
