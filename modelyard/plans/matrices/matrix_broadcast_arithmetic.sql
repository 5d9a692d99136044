WITH
{{ biopsy_cells }},
cells AS (
    SELECT *, x - avg(x) OVER (PARTITION BY feature) AS deviation, sum(x) OVER (PARTITION BY sample_id) AS row_sum
    FROM biopsy_cells
)
SELECT
    sample_id,
    list(2 * x + 10 ORDER BY feature) AS scaled,
    list(deviation ORDER BY feature) AS centred,
    list(x / row_sum ORDER BY feature) FILTER (row_sum <> 0) AS row_share,
    list(x * deviation ORDER BY feature) AS product
FROM cells
GROUP BY sample_id
