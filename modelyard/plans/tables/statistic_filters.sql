WITH
{{ ages_and_fares }},
fares AS (SELECT passenger_id, x AS tested_value FROM ages_and_fares WHERE column_name = 'fare'),
ages AS (SELECT passenger_id, x AS tested_value FROM ages_and_fares WHERE column_name = 'age')
SELECT 'above_mean' AS selection, * FROM fares QUALIFY tested_value > avg(tested_value) OVER ()
UNION ALL SELECT 'up_to_median', * FROM fares QUALIFY tested_value <= median(tested_value) OVER ()
UNION ALL SELECT 'top_quartile', * FROM fares QUALIFY tested_value >= quantile_cont(tested_value, 0.75) OVER ()
UNION ALL SELECT 'middle_half', * FROM ages
QUALIFY tested_value BETWEEN quantile_cont(tested_value, 0.25) OVER () AND quantile_cont(tested_value, 0.75) OVER ()
