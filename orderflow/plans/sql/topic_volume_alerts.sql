WITH counted AS (
    SELECT floor(epoch(msg_time) / 3600)::BIGINT AS hour, count(*) AS messages FROM order_messages GROUP BY hour
),
hours AS (
    SELECT hour, coalesce(messages, 0) AS message_count
    FROM (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM counted)
    LEFT JOIN counted USING (hour)
)
SELECT
    to_timestamp(hour * 3600) AS hour_start, message_count,
    if(count(*) OVER week = 7, median(message_count) OVER week, NULL)::BIGINT AS baseline,
    CASE
        WHEN baseline IS NULL OR baseline < 5 THEN 'unknown'
        WHEN message_count < baseline / 4 THEN 'low'
        WHEN message_count > baseline * 3 THEN 'high'
        ELSE 'normal'
    END AS status
FROM hours
WINDOW week AS (PARTITION BY hour % 24 ORDER BY hour RANGE BETWEEN 168 PRECEDING AND 24 PRECEDING)
