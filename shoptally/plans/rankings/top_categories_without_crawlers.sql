WITH crawlers AS (
    SELECT DISTINCT device_id, true AS crawler FROM shop_events
    WHERE event_type = 'view' AND event_time IS NOT NULL
    GROUP BY device_id, date_trunc('minute', make_timestamp(epoch_us(event_time)))
    HAVING count(DISTINCT event_id) >= 20
), counts AS (
    SELECT category_id,
           count(*) FILTER (crawler IS NULL AND event_type = 'view') AS view_count,
           count(*) FILTER (crawler IS NULL AND event_type = 'cart') AS cart_count,
           count(*) FILTER (crawler IS NULL AND event_type = 'purchase') AS purchase_count,
           count(*) FILTER (crawler AND event_type = 'view') AS removed_views
    FROM shop_events LEFT JOIN crawlers USING (device_id) GROUP BY ALL HAVING view_count > 0
)
SELECT row_number() OVER (ORDER BY view_count DESC, cart_count DESC, purchase_count DESC, category_id) AS rank, *
FROM counts QUALIFY rank <= 10
