WITH
{{ biopsy_cells }},
members AS (
    SELECT x, unnest(['row', 'column', 'all']) AS axis, unnest([sample_id, feature, 0]) AS idx FROM biopsy_cells
)
SELECT axis, idx, count(*) AS n_cells, sum(x) AS total, avg(x) AS mean, max(x) AS max_value FROM members GROUP BY ALL
