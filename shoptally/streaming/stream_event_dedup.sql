SELECT event_id, event_time, received_at, event_type, category_id, product_id,
       replace(address_name, chr(160), '') AS area
FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
