SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries,
       max(received_at) OVER (PARTITION BY event_id) AS last_received_at
FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
