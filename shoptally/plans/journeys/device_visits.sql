WITH first_deliveries AS (
    SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), pauses AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER history + INTERVAL 30 MINUTE, true) AS starts_visit
    FROM first_deliveries WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW history AS (PARTITION BY device_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, (sum(starts_visit::INT) OVER (PARTITION BY device_id ORDER BY event_time, event_id))::BIGINT
           AS visit_number
    FROM pauses
)
SELECT device_id, visit_number, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       first(replace(address_name, chr(160), '') ORDER BY event_time, event_id) AS entry_area
FROM numbered GROUP BY device_id, visit_number
