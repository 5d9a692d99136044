WITH days AS (
    SELECT
        l_shipdate::DATE AS sale_date,
        sum(if(l_returnflag = 'A', l_quantity, 0)) AS units_a,
        sum(if(l_returnflag = 'N', l_quantity, 0)) AS units_n,
        sum(if(l_returnflag = 'R', l_quantity, 0)) AS units_r,
        sum(l_quantity) AS total_units
    FROM lineitem
    WHERE l_shipdate IS NOT NULL AND isfinite(l_quantity) AND l_returnflag IN ('A', 'N', 'R')
    GROUP BY ALL
)
SELECT
    *,
    total_units > avg(total_units) OVER () AS above_average,
    row_number() OVER (ORDER BY total_units DESC, sale_date) = 1 AS is_best,
    row_number() OVER (ORDER BY total_units, sale_date) = 1 AS is_worst
FROM days
