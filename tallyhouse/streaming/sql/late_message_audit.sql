WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, received) AS slot FROM {{sales_events}}
), judged AS (
    SELECT *, window_end + INTERVAL 1 MINUTE <= max(event_time) OVER (
        ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS is_late
    FROM slotted
)
SELECT date_trunc('hour', received) AS received_hour, category, count(*) AS messages,
    count(*) FILTER (is_late) AS late_messages,
    coalesce(sum(price * quantity) FILTER (is_late), 0) AS late_sales,
    max(date_diff('second', event_time, received)) AS max_delay_seconds
FROM judged
GROUP BY ALL
