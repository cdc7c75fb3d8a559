SELECT
    msg_partition, msg_offset,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN body IS NULL THEN 'malformed'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(body, '$.quantity') <> 'NULL' AND quantity IS NULL THEN 'bad_quantity'
        WHEN json_type(body, '$.unit_price') <> 'NULL' AND unit_price IS NULL THEN 'bad_unit_price'
    END AS reason,
    octet_length(msg_value)::INTEGER AS value_bytes
FROM parsed_messages
WHERE reason IS NOT NULL
