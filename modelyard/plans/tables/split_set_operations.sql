WITH a AS (SELECT text FROM emotion_texts WHERE split = 'train' AND text IS NOT NULL),
b AS (SELECT text FROM emotion_texts WHERE split = 'test' AND text IS NOT NULL)
SELECT 'concat' AS operation, text, count(*) AS n_copies FROM (FROM a UNION ALL FROM b) GROUP BY text
UNION ALL SELECT 'union', text, 1 FROM (FROM a UNION FROM b)
UNION ALL SELECT 'intersect', text, 1 FROM (FROM a INTERSECT FROM b)
UNION ALL SELECT 'except', text, 1 FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'symmetric', text, 1 FROM ((FROM a EXCEPT FROM b) UNION (FROM b EXCEPT FROM a))
