WITH
{{ ages_and_fares }},
quartiles AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM ages_and_fares GROUP BY ALL
)
SELECT
    column_name, passenger_id,
    x AS outlier_value,
    if(x < q1, 'low', 'high') AS side,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence
FROM ages_and_fares JOIN quartiles USING (column_name)
WHERE x NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
