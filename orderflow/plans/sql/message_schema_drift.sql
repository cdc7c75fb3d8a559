WITH fields AS (
    SELECT
        msg_time, field_name,
        CASE json_type(body, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
        END AS json_type
    FROM (SELECT msg_time, body, unnest(json_keys(body)) AS field_name FROM parsed_messages)
)
SELECT
    field_name, json_type, count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    CASE
        WHEN field_name IN ('quantity', 'unit_price')
            THEN if(json_type IN ('number', 'null'), 'ok', 'wrong_type')
        WHEN field_name IN ('customer_id', 'product_id')
            THEN if(json_type IN ('string', 'null'), 'ok', 'wrong_type')
        WHEN field_name IN ('event_id', 'event_type', 'order_id', 'event_timestamp')
            THEN if(json_type = 'string', 'ok', 'wrong_type')
        ELSE 'unknown_field'
    END AS status
FROM fields
GROUP BY field_name, json_type
