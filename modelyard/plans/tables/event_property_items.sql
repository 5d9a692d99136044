WITH objects AS (
    SELECT event_id, props FROM events WHERE CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' END
),
keys AS (SELECT *, unnest(list_distinct(json_keys(props))) AS key FROM objects)
SELECT event_id, key, props ->> ('/' || key) AS value FROM keys WHERE key NOT IN ('type', 'user')
UNION ALL
SELECT event_id, 'type', event_type FROM events
