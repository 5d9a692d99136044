embedding_cells AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) - 1 AS dimension, unnest(embedding) AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64
)
