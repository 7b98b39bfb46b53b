WITH arrivals AS (
    SELECT device_id, date_trunc('minute', event_time) AS clock_minute, event_id, min(received_at) AS arrived_at
    FROM shop_events WHERE event_type = 'view' AND device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), blocks AS (
    SELECT device_id, min(arrived_at) AS blocked_at
    FROM (FROM arrivals QUALIFY row_number() OVER (PARTITION BY device_id, clock_minute ORDER BY arrived_at) = 20)
    GROUP BY device_id
)
SELECT device_id, blocked_at, count(*) FILTER (blocked_at IS NULL OR received_at <= blocked_at) AS passed_rows,
       count(*) FILTER (received_at > blocked_at) AS held_rows
FROM shop_events LEFT JOIN blocks USING (device_id) GROUP BY ALL
