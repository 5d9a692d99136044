WITH shares AS (
    SELECT
        o_orderkey AS order_id,
        o_totalprice AS amount,
        row_number() OVER largest_first AS position,
        sum(o_totalprice) OVER largest_first / sum(o_totalprice) OVER () AS cumulative_share
    FROM orders
    WHERE isfinite(o_totalprice) AND o_totalprice > 0
    WINDOW largest_first AS (ORDER BY o_totalprice DESC, o_orderkey)
)
SELECT *, position <= min(position) FILTER (cumulative_share >= 0.95) OVER () AS kept FROM shares
