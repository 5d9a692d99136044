WITH scored AS (
    SELECT DISTINCT response_id, 5 * (factual_correctness::BIGINT + completeness + safety + readability) AS score
    FROM responses
)
SELECT
    *,
    coalesce(score >= 80, false) AS passed,
    CASE WHEN score >= 90 THEN 'Excellent' WHEN score >= 80 THEN 'Good' ELSE 'Needs Improvement' END AS band,
    row_number() OVER (ORDER BY score DESC NULLS LAST, response_id) AS sort_position
FROM scored
