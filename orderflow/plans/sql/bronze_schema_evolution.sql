SELECT
    msg_partition, msg_offset, event_id,
    json_extract_string(wide_body, '$.channel') AS channel,
    if(
        json_type(wide_body, '$.schema_version') IN ('BIGINT', 'UBIGINT'),
        TRY_CAST(json_extract_string(wide_body, '$.schema_version') AS INTEGER),
        NULL
    ) AS schema_version
FROM (
    SELECT *, if(msg_time >= TIMESTAMPTZ '2025-06-23 00:00:00+00', body, NULL) AS wide_body
    FROM parsed_messages
)
