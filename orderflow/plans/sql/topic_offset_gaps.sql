SELECT
    msg_partition, lag(msg_offset) OVER by_offset + 1 AS first_missing, msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count, lag(msg_time) OVER by_offset AS time_before,
    msg_time AS time_after
FROM order_messages
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
