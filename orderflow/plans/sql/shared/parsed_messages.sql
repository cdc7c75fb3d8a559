SELECT
    *,
    json_extract_string(body, '$.event_id') AS event_id,
    json_extract_string(body, '$.event_type') AS event_type,
    json_extract_string(body, '$.order_id') AS order_id,
    json_extract_string(body, '$.customer_id') AS customer_id,
    json_extract_string(body, '$.product_id') AS product_id,
    if(
        json_type(body, '$.quantity') IN ('BIGINT', 'UBIGINT'),
        TRY_CAST(json_extract_string(body, '$.quantity') AS INTEGER),
        NULL
    ) AS quantity,
    TRY_CAST(json_extract_string(body, '$.unit_price') AS DECIMAL(10, 2)) AS unit_price,
    json_extract_string(body, '$.event_timestamp') AS event_timestamp
FROM (
    SELECT *, if(json_valid(text), text, NULL) AS body
    FROM (SELECT *, TRY(decode(msg_value)) AS text FROM order_messages)
)
