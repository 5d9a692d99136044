WITH joined AS (
    SELECT 'inner' AS join_kind, * FROM customer JOIN orders ON o_custkey = c_custkey
    UNION ALL SELECT 'left', * FROM customer LEFT JOIN orders ON o_custkey = c_custkey
    UNION ALL SELECT 'right', * FROM customer RIGHT JOIN orders ON o_custkey = c_custkey
    UNION ALL SELECT 'outer', * FROM customer FULL JOIN orders ON o_custkey = c_custkey
)
SELECT
    join_kind,
    coalesce(c_custkey, o_custkey) AS customer_id,
    o_orderkey AS order_id,
    c_name AS customer_name,
    c_mktsegment AS segment,
    o_totalprice AS amount
FROM joined
