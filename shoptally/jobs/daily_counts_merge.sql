SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, category_id,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       max(date_trunc('week', make_timestamp(epoch_us(received_at))))::DATE AS last_load
FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY ALL
