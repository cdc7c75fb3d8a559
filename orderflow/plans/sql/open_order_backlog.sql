WITH paid AS (
    SELECT
        timezone('UTC', paid_seen)::DATE AS opens,
        if(shipped_seen IS NULL, NULL, timezone('UTC', greatest(shipped_seen, paid_seen))::DATE) AS closes
    FROM order_stages
    WHERE paid_seen IS NOT NULL
),
dates AS (
    SELECT unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 DAY))::DATE AS report_date
    FROM paid
)
SELECT
    report_date, count(*) FILTER (opens = report_date) AS opened,
    count(*) FILTER (closes = report_date) AS closed,
    count(*) FILTER (closes IS NULL OR closes > report_date) AS open_at_end
FROM dates JOIN paid ON opens <= report_date
GROUP BY report_date
