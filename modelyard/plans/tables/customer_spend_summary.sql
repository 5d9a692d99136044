SELECT
    c_custkey AS customer_id,
    c_name AS customer_name,
    round(coalesce(sum(o_totalprice) FILTER (isfinite(o_totalprice)), 0), 2) AS total_spent,
    round(avg(o_totalprice) FILTER (isfinite(o_totalprice)), 2) AS avg_order,
    count(*) FILTER (isfinite(o_totalprice)) AS order_count
FROM customer JOIN orders ON o_custkey = c_custkey
GROUP BY ALL
