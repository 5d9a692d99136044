WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
drawn AS (SELECT sha256('1:' || vec_id) AS draw, vector FROM vectors ORDER BY draw LIMIT 16),
centroids AS (
    SELECT 0 AS moves, (row_number() OVER (ORDER BY draw) - 1)::INT AS cluster, vector AS centroid FROM drawn
    UNION ALL
    SELECT
        moves + 1, cluster,
        CASE WHEN members IS NULL THEN centroid ELSE list_transform(
            range(1, 65), lambda i: floor(list_sum(list_transform(members, lambda v: v[i])) / len(members))::BIGINT
        ) END
    FROM centroids LEFT JOIN (
        SELECT cluster, list(vector) AS members
        FROM (
            SELECT cluster, vector
            FROM vectors, centroids
            QUALIFY row_number() OVER (
                PARTITION BY vec_id
                ORDER BY list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i]))), cluster
            ) = 1
        )
        GROUP BY cluster
    ) USING (cluster)
    WHERE moves < 3
),
assigned AS (
    SELECT
        vec_id, cluster, centroid,
        list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
    FROM vectors, centroids
    WHERE moves = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT
    vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
