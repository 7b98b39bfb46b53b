WITH first_deliveries AS (
    SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT event_id, device_id, product_id, event_time, replace(address_name, chr(160), '') AS area, price
FROM first_deliveries cart
WHERE event_type = 'cart' AND device_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM first_deliveries later
      WHERE later.event_type IN ('purchase', 'remove_from_cart')
        AND later.device_id = cart.device_id AND later.product_id = cart.product_id
        AND later.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 24 HOUR
  )
