SELECT
    timezone('UTC', processing_timestamp)::DATE AS processing_date,
    CASE
        WHEN seconds IS NULL THEN 'unknown' WHEN seconds < 0 THEN 'future'
        WHEN seconds < 120 THEN 'under_2_minutes' WHEN seconds < 3600 THEN 'under_1_hour'
        WHEN seconds < 86400 THEN 'under_1_day' ELSE 'day_or_more'
    END AS delay_band,
    count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY processing_date) AS day_share
FROM (
    SELECT *, (epoch_us(processing_timestamp) - epoch_us(event_timestamp)) / 1e6 AS seconds FROM first_events
)
GROUP BY processing_date, delay_band
