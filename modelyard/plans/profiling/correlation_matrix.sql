WITH cells AS (
    FROM (
        SELECT sample_id, generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS x
        FROM biopsies WHERE len(features) = 30
    )
    WHERE isfinite(x)
),
observed AS (
    SELECT
        a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM cells a JOIN cells b USING (sample_id)
    GROUP BY ALL
),
pairs AS (SELECT (pair // 30)::INT AS feature_a, (pair % 30)::INT AS feature_b FROM range(900) AS numbers(pair))
SELECT feature_a, feature_b, coalesce(n, 0) AS n, r FROM pairs LEFT JOIN observed USING (feature_a, feature_b)
