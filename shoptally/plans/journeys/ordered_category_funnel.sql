WITH views AS (
    SELECT *, min(event_time) FILTER (event_type = 'view')
              OVER (PARTITION BY session_id, product_id, category_id) AS viewed_at
    FROM shop_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), carts AS (
    SELECT *, min(event_time) FILTER (event_type = 'cart' AND event_time >= viewed_at)
              OVER (PARTITION BY session_id, product_id, category_id) AS carted_at
    FROM views WHERE viewed_at IS NOT NULL
)
SELECT category_id, count(DISTINCT session_id) AS view_sessions,
       count(DISTINCT session_id) FILTER (carted_at IS NOT NULL) AS cart_sessions,
       count(DISTINCT session_id) FILTER (event_type = 'purchase' AND event_time >= carted_at) AS purchase_sessions
FROM carts GROUP BY category_id
