WITH
{{ embedding_cells }},
placed AS (SELECT *, floor(vec_id / 256)::BIGINT AS block FROM embedding_cells)
SELECT dimension::INT AS dimension, block, list(vec_id ORDER BY vec_id) AS vec_ids, list(x ORDER BY vec_id) AS cells
FROM placed
GROUP BY ALL
