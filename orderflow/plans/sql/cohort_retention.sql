WITH activity AS (
    SELECT
        customer_id, date_trunc('week', timezone('UTC', event_timestamp))::DATE AS week,
        min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM first_events
    WHERE event_type = 'order_created' AND event_timestamp IS NOT NULL
)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_week) AS cohort_size FROM activity)
GROUP BY cohort_week, weeks_since, cohort_size
