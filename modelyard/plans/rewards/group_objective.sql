WITH compared AS (
    SELECT
        prompt_id,
        (reward - avg(reward) OVER own) / (stddev_pop(reward) OVER own + 1e-8) AS a,
        new_prob / old_prob AS r,
        new_prob / sum(new_prob) OVER own AS p,
        ref_prob / sum(ref_prob) OVER own AS q
    FROM (SELECT DISTINCT * FROM responses)
    WHERE isfinite(reward + old_prob + new_prob + ref_prob) AND least(old_prob, new_prob, ref_prob) > 0
    WINDOW own AS (PARTITION BY prompt_id)
)
SELECT
    prompt_id,
    count(*) AS n_responses,
    avg(least(r * a, least(greatest(r, 0.8), 1.2) * a)) AS mean_surrogate,
    sum(p * (ln(p + 1e-8) - ln(q + 1e-8))) AS kl,
    mean_surrogate - 0.08 * kl AS objective
FROM compared
GROUP BY prompt_id
