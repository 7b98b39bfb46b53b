SELECT date_trunc('hour', make_timestamp(epoch_us(event_time))) AT TIME ZONE 'UTC' AS hour_start, category_id,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM shop_events
WHERE event_type IN ('view', 'cart', 'purchase')
  AND event_time BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 5 MINUTE
GROUP BY ALL
