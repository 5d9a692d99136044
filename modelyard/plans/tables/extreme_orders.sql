SELECT
    o_orderpriority AS priority,
    first(o_orderkey ORDER BY o_totalprice DESC, o_orderkey) FILTER (isfinite(o_totalprice)) AS largest_order_id,
    max(o_totalprice) FILTER (isfinite(o_totalprice)) AS largest_amount,
    first(o_orderkey ORDER BY o_totalprice, o_orderkey) FILTER (isfinite(o_totalprice)) AS smallest_order_id,
    min(o_totalprice) FILTER (isfinite(o_totalprice)) AS smallest_amount
FROM orders
WHERE o_orderpriority IS NOT NULL
GROUP BY ALL
