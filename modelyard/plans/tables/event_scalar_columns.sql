WITH parsed AS (
    SELECT
        event_id, ts,
        if(isfinite(value), value, NULL) AS x,
        CASE WHEN json_valid(props) THEN if(json_type(props) = 'OBJECT', props, '{}') ELSE '{}' END AS members
    FROM events
)
SELECT
    event_id,
    ts::DATE AS event_date,
    strftime(ts, '%Y%m%d_%H%M%S_%f') AS stamp,
    CASE WHEN x >= 0 THEN sqrt(x) END AS root,
    CASE WHEN x > 0 THEN ln(x) END AS log_value,
    CASE WHEN x IS NOT NULL THEN least(greatest(x, 0), 100) END AS clipped,
    floor(x / 4) AS quotient,
    x - 4 * floor(x / 4) AS remainder,
    coalesce(if(json_type(members, 'k') IN ('BIGINT', 'UBIGINT'), try_cast(members ->> 'k' AS BIGINT), NULL), -1) AS k,
    list_sort(list_distinct(list_append(json_keys(members), 'seen'))) AS prop_keys
FROM parsed
