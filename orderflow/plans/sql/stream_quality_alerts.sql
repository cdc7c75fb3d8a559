SELECT
    to_timestamp(floor(epoch(ingest_time) / 21600) * 21600) AS window_start, count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS invalid_rows, invalid_rows / row_count AS invalid_rate,
    invalid_rows >= 5 AND invalid_rows > 0.15 * row_count AS alert
FROM checked_bronze
GROUP BY window_start
