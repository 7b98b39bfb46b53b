WITH first_deliveries AS (
    SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), views AS (
    SELECT * FROM first_deliveries WHERE event_type = 'view'
)
SELECT p.event_id, p.user_id, p.product_id, count(v.event_id) OVER (PARTITION BY p.event_id) AS prior_views,
       v.event_id AS view_event_id, v.event_time AS viewed_at, replace(v.address_name, chr(160), '') AS view_area
FROM first_deliveries p LEFT JOIN views v
  ON v.user_id = p.user_id AND v.product_id = p.product_id
 AND v.event_time BETWEEN p.event_time - INTERVAL 168 HOUR AND p.event_time
WHERE p.event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_time DESC, v.event_id DESC) = 1
