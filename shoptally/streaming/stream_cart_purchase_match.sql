WITH first_deliveries AS (
    SELECT * FROM shop_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), usable AS (
    SELECT * FROM first_deliveries
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL
      AND event_time BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 5 MINUTE
)
SELECT c.event_id AS cart_event_id, p.event_id AS purchase_event_id, c.session_id, c.product_id,
       c.event_time AS carted_at, p.event_time AS purchased_at
FROM usable c LEFT JOIN (SELECT * FROM usable WHERE event_type = 'purchase') p
  ON p.session_id = c.session_id AND p.product_id = c.product_id
 AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 1 HOUR
WHERE c.event_type = 'cart'
