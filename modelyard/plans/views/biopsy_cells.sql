biopsy_cells AS (
    SELECT sample_id, target, generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS x
    FROM biopsies
    WHERE len(features) = 30 AND len(list_filter(features, lambda v: isfinite(v))) = 30
)
