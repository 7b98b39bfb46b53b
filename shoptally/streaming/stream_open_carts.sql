SELECT device_id, product_id, max(event_time) FILTER (event_type = 'cart') AS carted_at
FROM shop_events WHERE device_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
HAVING carted_at > coalesce(max(event_time) FILTER (event_type IN ('purchase', 'remove_from_cart')), '-infinity')
