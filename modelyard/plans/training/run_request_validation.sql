WITH effective AS (
    SELECT
        * REPLACE (
            use_pca OR (fast_mode AND dataset = 'garment_images') AS use_pca,
            if(fast_mode AND dataset = 'garment_images', least(greatest(pca_components, 10), 64), pca_components)
                AS pca_components,
            if(fast_mode, least(logreg_max_iter, 250), logreg_max_iter) AS logreg_max_iter,
            if(fast_mode, least(rf_n_estimators, 120), rf_n_estimators) AS rf_n_estimators,
            if(fast_mode, least(gb_n_estimators, 120), gb_n_estimators) AS gb_n_estimators,
            if(fast_mode, least(mlp_max_iter, 180), mlp_max_iter) AS mlp_max_iter
        ),
        list_filter(
            [
                regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
                FOR piece IN string_split(mlp_hidden_layer_sizes, ',')
            ],
            lambda piece: piece <> ''
        ) AS pieces
    FROM run_requests
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(test_size + logreg_c + gb_learning_rate + mlp_alpha)
),
checked AS (
    SELECT
        request_id,
        CASE
            WHEN dataset IS NULL THEN 'missing'
            WHEN dataset NOT IN ('biopsies', 'garment_images') THEN 'dataset'
            WHEN test_size NOT BETWEEN 0.1 AND 0.4 THEN 'test_size'
            WHEN dataset = 'biopsies' AND use_pca THEN 'use_pca'
            WHEN dataset = 'garment_images' AND pca_components NOT BETWEEN 10 AND 256 THEN 'pca_components'
            WHEN logreg_c <= 0 THEN 'logreg_c'
            WHEN rf_n_estimators < 10 THEN 'rf_n_estimators'
            WHEN gb_learning_rate <= 0 THEN 'gb_learning_rate'
            WHEN len(pieces) = 0 OR false IN [
                regexp_full_match(piece, '[0-9]{1,9}') AND regexp_matches(piece, '[1-9]') FOR piece IN pieces
            ] THEN 'layers'
        END AS error
    FROM (SELECT request_id FROM run_requests) LEFT JOIN effective USING (request_id)
)
SELECT
    checked.*, use_pca, pca_components, logreg_max_iter, rf_n_estimators, gb_n_estimators, mlp_max_iter,
    pieces::INT[] AS layers
FROM checked LEFT JOIN effective ON effective.request_id = checked.request_id AND error IS NULL
