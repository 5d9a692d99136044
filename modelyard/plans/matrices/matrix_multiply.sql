WITH
{{ embedding_cells }},
b AS (SELECT label AS class, dimension, avg(x::DOUBLE) AS y FROM embedding_cells WHERE label IS NOT NULL GROUP BY ALL),
dots AS (SELECT vec_id, class, sum(x * y) AS score FROM embedding_cells JOIN b USING (dimension) GROUP BY ALL),
mixes AS (SELECT vec_id, dimension, sum(score * y) AS cell FROM dots JOIN b USING (class) GROUP BY ALL),
scores AS (SELECT vec_id, list(score ORDER BY class) AS own FROM dots GROUP BY vec_id)
SELECT vec_id, coalesce(any_value(own), []) AS scores, list(coalesce(cell, 0) ORDER BY dimension) AS mixed
FROM embedding_cells LEFT JOIN mixes USING (vec_id, dimension) LEFT JOIN scores USING (vec_id)
GROUP BY vec_id
