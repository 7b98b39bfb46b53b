WITH pauses AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) + INTERVAL 30 MINUTE
              AS after_pause
    FROM shop_events
    WHERE device_id IS NOT NULL
      AND event_time BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 5 MINUTE
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY device_id ORDER BY event_time) AS visit FROM pauses
)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered GROUP BY device_id, visit
